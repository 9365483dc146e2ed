"""Column lists and defaults of the transit-candidate catalogue."""

from __future__ import annotations

# Catalogue tables.
RAW_CATALOGUE = "koi_cumulative"
VETTING = "koi_vetting"
CLEANED = "koi_cleaned"
ARRIVALS = "koi_arrivals"

KEY = "rowid"
LABEL = "koi_disposition"

# Columns removed before training: identifiers, the four false-positive flags
# (they leak the label) and inessential text and dates.
LEAKING_FLAGS = ["koi_fpflag_nt", "koi_fpflag_ss", "koi_fpflag_co", "koi_fpflag_ec"]
DROPPED_COLUMNS = [
    "index",
    "kepid",
    "koi_eccen_err1",
    "koi_fpflag_nt",
    "koi_fpflag_ss",
    "koi_fpflag_co",
    "koi_fpflag_ec",
    "koi_sparprov",
    "koi_trans_mod",
    "koi_datalink_dvr",
    "koi_datalink_dvs",
    "koi_tce_delivname",
    "koi_parm_prov",
    "koi_limbdark_mod",
    "koi_fittype",
    "koi_disp_prov",
    "koi_comment",
    "kepoi_name",
    "kepler_name",
    "koi_vet_date",
    "koi_pdisposition",
]

# The radius ratio and its signed errors, from which the bounds are derived.
RADIUS_RATIO = ("koi_ror", "koi_ror_err1", "koi_ror_err2")

# Columns that identify an arrival rather than describe it.
ARRIVAL_IDS = ["rowid", "kepid", "kepoi_name", "observed_at", "arrived_at"]
