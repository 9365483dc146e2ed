"""Labels, feature validation, assembly, standardisation and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.functions.columns import col, field_types, is_fractional, is_numeric
from transitlab.functions.expressions import FALSE_POSITIVE, binary_label, hash_split_value


def encode_label(df: DataFrame, column: str, positive: str = FALSE_POSITIVE, out: str = "label") -> DataFrame:
    """Append ``out``: 1.0 where ``column`` equals ``positive`` exactly, else 0.0 (null included)."""
    return df.withColumn(out, binary_label(column, positive))


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Every column not in ``exclude``, in table order."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def validate_features(df: DataFrame, features: Sequence[str]) -> None:
    """Fail, naming the columns, if a feature is not numeric or holds a null or NaN.

    Types are checked from the schema; nulls and NaN need one aggregation pass
    (eager), skipped when the type check already fails.
    """
    types = field_types(df)
    bad_type = [c for c in features if not is_numeric(types[c])]
    if bad_type:
        raise ValueError(f"feature columns are not numeric: {', '.join(bad_type)}")
    if not features:
        raise ValueError("no feature columns")
    checks = []
    for i, c in enumerate(features):
        invalid = col(c).isNull()
        if is_fractional(types[c]):
            invalid = invalid | F.isnan(col(c))
        checks.append(F.max(F.when(invalid, F.lit(1)).otherwise(F.lit(0))).alias(f"b{i}"))
    row = df.agg(*checks).first()
    bad = [c for i, c in enumerate(features) if row[f"b{i}"]]
    if bad:
        raise ValueError(f"feature columns hold null or NaN values: {', '.join(bad)}")


def feature_arrays(
    df: DataFrame,
    key: str,
    label_col: str,
    positive: str = FALSE_POSITIVE,
    validate: bool = True,
) -> DataFrame:
    """Per row: key, label and ``features``, every other column as a double, in table order."""
    features = feature_columns(df, [key, label_col])
    if validate:
        validate_features(df, features)
    return df.select(
        col(key).alias(key),
        binary_label(label_col, positive).alias("label"),
        F.array(*[col(c).cast("double") for c in features]).alias("features"),
    )


def assembler(features: Sequence[str], out: str = "features") -> VectorAssembler:
    """A vector assembler that rejects null and NaN values."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Append a vector column packing ``features`` in order (sparse or dense, as Spark chooses)."""
    return assembler(features, out).transform(df)


def densify_vectors(df: DataFrame, column: str) -> DataFrame:
    """Replace a vector column by its dense form; no value changes."""
    return df.withColumn(column, array_to_vector(vector_to_array(col(column))))


def scaler_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: name, position, mean and sample standard deviation (null below two rows)."""
    aggs = []
    for i, c in enumerate(features):
        x = col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(i).alias("position"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
            )
            for i, c in enumerate(features)
        ]
    )
    return one.select(F.inline(rows))


def standardize_columns(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Replace each feature by ``(x - mean) / stddev`` as a double, 0.0 where the deviation is 0.

    Mean and sample deviation come from one aggregation over ``df``, joined back
    as a one-row broadcast, so the whole transform stays lazy.
    """
    aggs = []
    for i, c in enumerate(features):
        x = col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    stats = df.agg(*aggs)
    joined = df.crossJoin(F.broadcast(stats))
    scaled = []
    for i, c in enumerate(features):
        sd = F.col(f"_s{i}")
        z = (col(c).cast("double") - F.col(f"_m{i}")) / sd
        scaled.append(F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(z).alias(c))
    return joined.select(*[col(k) for k in keep], *scaled)


def standard_scaler(inp: str = "features", out: str = "scaled") -> StandardScaler:
    """Centre and divide by the sample deviation; a zero deviation maps the feature to 0.0."""
    return StandardScaler(inputCol=inp, outputCol=out, withMean=True, withStd=True)


def fit_scaler(df: DataFrame, inp: str = "features", out: str = "scaled") -> StandardScalerModel:
    """Fit a standard scaler on ``df`` (one aggregation pass, eager)."""
    return standard_scaler(inp, out).fit(df)


def keyed_split(df: DataFrame, key: str, seed: int = 12345, test_from: float = 0.9) -> DataFrame:
    """Append ``u`` (the key's hash split value) and ``split``: ``test`` when u >= test_from."""
    u = hash_split_value(key, seed)
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") >= F.lit(test_from), F.lit("test")).otherwise(F.lit("train"))
    )


def random_split(df: DataFrame, test_share: float = 0.1, seed: int = 12345) -> DataFrame:
    """Append ``split``, ``train`` or ``test``, from one seeded random draw for each row.

    Which row lands where depends on the input's partitioning; use ``keyed_split`` for
    a split that can be repeated on other layouts.
    """
    return df.withColumn("split", F.when(F.rand(seed) < test_share, "test").otherwise("train"))
