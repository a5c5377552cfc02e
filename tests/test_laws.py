"""Laws the jobs' results obey, checked on the small tables and on generated input."""

import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callstream.operators.changelog import retract_changelog
from callstream.operators.running import Running, running_aggregate
from callstream.operators.windows import assign_windows
from callstream.plans import counts, ingest, records, talk_time, words


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_calls_per_station_sum_to_the_rows(spark, small):
    logs = spark.read.parquet(os.path.join(small, "station_logs.parquet"))
    assert total(records.calls_per_station(spark, small), "calls") == logs.count()


def test_arrival_counts_add_up(spark, small):
    good = ingest.ingest_calls_short(spark, small).where("ok").count()
    assert total(counts.outcome_count_tumbling_5s(spark, small), "calls") == good
    assert total(counts.outcome_count_sliding(spark, small), "calls") == 2 * good
    five = counts.outcome_count_tumbling_5s(spark, small).withColumn(
        "w10", F.col("window_start") - F.pmod("window_start", F.lit(10000)))
    folded = five.groupBy("call_type", F.col("w10").alias("window_start")).agg(F.sum("calls").alias("calls"))
    ten = counts.outcome_count_tumbling_10s(spark, small).select("call_type", "window_start", "calls")
    assert folded.exceptAll(ten).count() == 0 and ten.exceptAll(folded).count() == 0


def test_validation_and_ingest_partition_the_feed(spark, small):
    parsed = ingest.ingest_calls_full(spark, small)
    bad_seqs = ingest.validate_station_lines(spark, small).select("seq")
    good_seqs = parsed.where("ok").select("seq")
    assert bad_seqs.intersect(good_seqs).count() == 0
    assert bad_seqs.count() + good_seqs.count() == parsed.count()


def test_changelog_folds_to_the_totals(spark, small):
    log = talk_time.talk_time_changelog(spark, small)
    signed = F.when(F.col("is_add"), F.col("total_duration")).otherwise(-F.col("total_duration"))
    folded = log.groupBy("sid").agg(F.sum(signed).alias("total_duration"))
    totals = talk_time.talk_time_by_caller(spark, small)
    assert folded.exceptAll(totals).count() == 0 and totals.exceptAll(folded).count() == 0
    last_add = talk_time.talk_time_adds(spark, small).groupBy("sid").agg(
        F.max_by("total_duration", "seq").alias("total_duration"))
    assert last_add.exceptAll(totals).count() == 0


def test_running_counts_end_at_the_word_counts(spark, small):
    run = words.running_word_count(spark, small)
    last = run.groupBy("word").agg(F.max("count").alias("count"), F.count(F.lit(1)).alias("n"))
    assert last.where("count <> n").count() == 0
    assert last.select("word", "count").exceptAll(words.word_count(spark, small)).count() == 0


quick = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@quick
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]),
                               st.integers(-5, 5)), min_size=1, max_size=40),
       width=st.integers(1, 7))
def test_changelog_matches_a_sequential_fold(spark, rows, width):
    df = spark.createDataFrame([(i * 3 - 20, k, v) for i, (k, v) in enumerate(rows)],
                               "seq long, sid string, duration long")
    got = sorted(tuple(r) for r in retract_changelog(df, "sid", "duration", total="t",
                                                     bucket_width=width).collect())
    expected, totals = [], {}
    for i, (k, v) in enumerate(rows):
        seq = i * 3 - 20
        if k not in totals:
            totals[k] = v
            expected.append((seq, True, k, v))
        elif v != 0:
            expected.append((seq, False, k, totals[k]))
            totals[k] += v
            expected.append((seq, True, k, totals[k]))
    assert got == sorted(expected)


@quick
@given(times=st.lists(st.one_of(st.none(), st.integers(-20000, 20000)), min_size=1, max_size=40),
       width=st.integers(1, 9))
def test_prior_maximum_matches_a_scan(spark, times, width):
    df = spark.createDataFrame(list(enumerate(times)), "seq long, t long")
    got = {r.seq: r.prior for r in running_aggregate(
        df, [], ["seq"], [Running("prior", "max", "t")], inclusive=False, bucket_width=width).collect()}
    best = None
    for seq, t in enumerate(times):
        assert got[seq] == best
        if t is not None:
            best = t if best is None else max(best, t)


@quick
@given(times=st.lists(st.integers(-10 ** 12, 10 ** 12), min_size=1, max_size=30))
def test_each_instant_lies_in_two_sliding_windows(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t long")
    rows = assign_windows(df, "t", 10000, 5000).collect()
    assert len(rows) == 2 * len(times)
    assert all(r.window_start <= r.t < r.window_start + 10000 and r.window_start % 5000 == 0
               for r in rows)


def test_floor_division_is_exact_across_the_long_range(spark):
    from callstream.operators.running import floor_div

    values = [-11, -10, -1, 0, 1, 9, 10, 2 ** 63 - 1, -(2 ** 63), 2 ** 53 + 1]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for width in (10, 3, 1 << 18):
        got = [r[0] for r in df.select(floor_div(F.col("v"), width)).collect()]
        assert got == [v // width for v in values]


@quick
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "hot", "hot"]), st.integers(-3, 9)),
                     min_size=1, max_size=40),
       width=st.integers(1, 4))
def test_two_summary_levels_match_one(spark, rows, width):
    df = spark.createDataFrame([(i * 2 - 7, k, v) for i, (k, v) in enumerate(rows)],
                               "seq long, k string, v long")
    aggs = [Running("total", "sum", "v"), Running("n", "count"), Running("top", "max", "v")]
    one = running_aggregate(df, ["k"], ["seq"], aggs, inclusive=False, bucket_width=width)
    two = running_aggregate(df, ["k"], ["seq"], aggs, inclusive=False, bucket_width=width,
                            summary_levels=2)
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, two.collect()))
