"""Streaming jobs stopped and restarted on small arriving files give the batch result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlab.operators.cleaning import add_error_bounds, fill_numeric_nulls
from transitlab.session import new_run_dir
from transitlab.streaming.jobs import (
    arrivals_per_day_stream,
    clean_arrivals_stream,
    read_stream,
    star_arrival_counts_stream,
    start_append,
    start_running_result,
)
from transitlab.streaming.results import read_result, result_writer

ARRIVAL_SCHEMA = (
    "rowid bigint, kepid bigint, kepoi_name string, observed_at timestamp, arrived_at timestamp, "
    "koi_ror double, koi_ror_err1 double, koi_ror_err2 double, koi_tce_plnt_num int"
)


def _arrivals(spark):
    # Made-up arrivals for the test, with a late row, re-sent copies, nulls and NaN.
    t = dt.datetime(2019, 1, 1)
    nan = float("nan")
    rows = [
        (1, 10, "K1.01", t, t + dt.timedelta(hours=1), 0.1, 0.01, -0.02, 1),
        (2, 10, "K1.02", t, t + dt.timedelta(days=30), None, 0.01, nan, None),  # arrives late
        (3, 11, "K2.01", t, t + dt.timedelta(hours=2), nan, None, -0.01, 2),
        (1, 10, "K1.01", t, t + dt.timedelta(hours=1), 0.1, 0.01, -0.02, 1),  # re-sent copy
        (4, 12, "K3.01", t, t + dt.timedelta(hours=3), 0.2, 0.0, 0.0, 1),
        (3, 11, "K2.01", t, t + dt.timedelta(hours=2), nan, None, -0.01, 2),  # re-sent copy
    ]
    return spark.createDataFrame(rows, ARRIVAL_SCHEMA)


def _two_runs(spark, first, second, build, start=start_append):
    run = new_run_dir(spark, "test-stream")
    source, sink, checkpoint = f"{run}/source", f"{run}/sink", f"{run}/checkpoint"
    first.write.parquet(source)
    for step in (0, 1):
        if step == 1:
            second.write.mode("append").parquet(source)
        stream = build(read_stream(spark, source, first.schema, max_files_per_trigger=1))
        start(stream, sink, checkpoint).awaitTermination()
    return sink


def _split(df):
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    rows = indexed.collect()
    cut = len(rows) // 2
    ids = [r["_i"] for r in rows]
    first = indexed.filter(F.col("_i").isin(ids[:cut])).drop("_i").coalesce(1)
    second = indexed.filter(F.col("_i").isin(ids[cut:])).drop("_i").coalesce(1)
    return first, second


def test_clean_arrivals_survives_a_restart(spark):
    arrivals = _arrivals(spark)
    first, second = _split(arrivals)
    sink = _two_runs(spark, first, second, clean_arrivals_stream)
    got = sorted(spark.read.parquet(sink).collect(), key=lambda r: r.rowid)
    unique = fill_numeric_nulls(arrivals.dropDuplicates(["rowid"]).drop("kepoi_name"))
    want = sorted(add_error_bounds(unique, "koi_ror", "koi_ror_err1", "koi_ror_err2").collect(), key=lambda r: r.rowid)
    assert [r.asDict() for r in got] == [r.asDict() for r in want]
    assert [r.rowid for r in got] == [1, 2, 3, 4]


def test_star_counts_count_copies_once(spark):
    first, second = _split(_arrivals(spark))
    sink = _two_runs(spark, first, second, star_arrival_counts_stream, start_running_result)
    got = {r.kepid: r.n_candidates for r in read_result(spark, sink).collect()}
    assert got == {10: 2, 11: 1, 12: 1}


def test_batches_save_only_their_changes(spark):
    first, second = _split(_arrivals(spark))
    sink = _two_runs(spark, first, second, star_arrival_counts_stream, start_running_result)
    state = spark._jvm.org.apache.hadoop.fs.Path(f"{sink.removesuffix('/sink')}/checkpoint/state/*/*/*.changelog")
    assert len(state.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(state)) > 0


def test_arrivals_per_day_with_late_ones(spark):
    # Made-up arrivals for the test: day 0 closes 7 days after its end.
    t, day = dt.datetime(2019, 1, 1), dt.timedelta(days=1)
    rows = [(1, t, t + day), (2, t + day / 2, t + 8 * day - dt.timedelta(microseconds=1)), (3, t, t + 8 * day), (4, t + 3 * day, t + 30 * day)]
    schema = "rowid bigint, observed_at timestamp, arrived_at timestamp"
    first, second = spark.createDataFrame(rows[2:], schema), spark.createDataFrame(rows, schema)
    sink = _two_runs(spark, first, second, arrivals_per_day_stream, start_running_result)
    got = sorted(map(tuple, read_result(spark, sink).collect()))
    assert got == [(dt.date(2019, 1, 1), 2, 1), (dt.date(2019, 1, 4), 0, 1)]


def test_readers_take_the_last_finished_result(spark):
    path = f"{new_run_dir(spark, 'results')}/t"

    def state():
        return sorted(r.k for r in read_result(spark, path).collect())

    with pytest.raises(FileNotFoundError):
        read_result(spark, path)
    write = result_writer(path)
    for batch in range(12):
        write(spark.range(batch).toDF("k"), batch)
    assert state() == list(range(11))
    result_writer(path)(spark.range(3).toDF("k"), 0)  # a new checkpoint counts from 0
    assert state() == [0, 1, 2]
    spark.range(9).toDF("k").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/9-unfinished")
    assert state() == [0, 1, 2]
