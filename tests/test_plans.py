"""Plan shapes that keep the jobs scalable: filters at the scan, narrow reads,
partial aggregation before every aggregate shuffle, and no single-partition
exchange over whole tables."""

import contextlib
import io
import os
import re

import pytest

from callstream.plans import counts, records, talk_time, words


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_success_filter_reaches_the_scan(spark, small):
    plan = plan_of(records.filter_success(spark, small))
    assert "EqualTo(call_type,success)" in plan


@pytest.mark.parametrize("job", [
                                 counts.outcome_count_sliding, words.word_count,
                                 talk_time.success_duration_by_caller, records.calls_per_station])
def test_aggregates_combine_before_the_shuffle(spark, small, job):
    plan = plan_of(job(spark, small))
    exchanges = plan.count("Exchange hashpartitioning")
    partials = len(re.findall(r"partial_(max|count|sum)", plan))
    assert exchanges >= 1 and partials >= exchanges


@pytest.mark.parametrize("job", [talk_time.talk_time_changelog, words.running_word_count])
def test_keyed_running_values_never_use_one_partition(spark, small, job):
    assert "SinglePartition" not in plan_of(job(spark, small))
