"""Flag combinations against counting every subset."""

import math
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.helpers import scale_dir
from transitlab.plans.comment_jobs import comment_flag_combinations, comment_flags


def test_flags_of_a_comment(spark):
    # comments made up for the test
    comments = ["B_2---A1 ---x---A1\u2003C\n12--D", "----E---", "", None, "--F---_9---_G"]
    rows = spark.createDataFrame([(c,) for c in comments], "c string")
    assert [r[0] for r in rows.select(comment_flags(rows.c)).collect()] == [["A1", "B_2", "C"], ["E"], [], [], ["_G"]]


@pytest.mark.parametrize("scale,share", [("sf0.01", 0.01), ("odd", 0.002)])
def test_combinations_equal_brute_force(spark, scale, share):
    rows = spark.read.parquet(f"{scale_dir(scale)}/koi_cumulative.parquet").select("rowid", "koi_disposition", "koi_comment").collect()
    have = {"FALSE POSITIVE": defaultdict(set), "CONFIRMED": defaultdict(set)}
    for r in rows:
        flags = sorted({p for p in re.split(r"\s+|-{3,}", r.koi_comment or "") if re.fullmatch(r"[A-Z0-9_]*[A-Z][A-Z0-9_]*", p, re.A)})
        for size in range(1, len(flags) + 1) if r.koi_disposition in have else ():
            for own in combinations(flags, size):
                have[r.koi_disposition]["---".join(own)].add(r.rowid)
    least = max(1, math.ceil(share * len({r.rowid for r in rows if r.koi_disposition == "FALSE POSITIVE"}) - 1e-9))
    want = {f: (len(own), len(have["CONFIRMED"][f])) for f, own in have["FALSE POSITIVE"].items() if len(own) >= least}
    got = comment_flag_combinations(spark, scale_dir(scale), share).collect()
    assert {r.flags: (r.n_false_positives, r.n_confirmed) for r in got} == want and len(got) == len(want) > 5
