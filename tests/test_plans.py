"""Physical plan properties that matter at scale, read from ``explain`` output."""

import contextlib
import datetime as dt
import io

import pytest

from starmart.plans import music, star_jobs
from starmart.sources.tables import read_table
from tests.conftest import data_dir


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark):
    root = data_dir("sf0.001")
    return {name: read_table(spark, root, name) for name in
            ("listen_log", "song_catalog", "session_events", "arrivals", "city_temperatures", "port_codes")}


def test_play_filter_and_columns_reach_the_scan(inputs):
    plan = plan_of(music.songplays_matched(inputs["listen_log"], inputs["song_catalog"]))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong), IsNotNull(ts)]" in plan
    log_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "page" in line][0]
    for unused in ("auth", "firstName", "registration", "status", "method", "source_file"):
        assert unused not in log_schema


def test_day_slice_filter_is_pushed(spark, inputs, scratch):
    log = inputs["listen_log"]
    rows = log.where(log.source_file == star_jobs.day_file(dt.date(2025, 11, 15)))
    assert "EqualTo(source_file,log_data/2025/11/2025-11-15-events.json)" in plan_of(rows)


def test_keyed_reductions_aggregate_partially_before_the_shuffle(inputs):
    plan = plan_of(music.dim_users_latest(inputs["listen_log"]))
    # Each reduction appears as a partial aggregate, an exchange, and a final aggregate.
    assert plan.count("SortAggregate") >= 4 or plan.count("HashAggregate") >= 4


SKEW_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_song_partition_is_split_across_tasks(spark):
    """One song holds about a tenth of all plays; its join partition must be split.

    Thresholds are lowered so the small table behaves like a large one, and the log
    is spread over several map tasks, as any large input is.
    """
    root = data_dir("sf0.01")
    log, cat = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        df = music.songplays_matched(log.repartition(8), cat)
        rows = len(df.collect())  # runs this plan itself, so explain shows its final form
        plan = plan_of(df, "simple")
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    assert rows == music.songplays_matched(log, cat).count()


def test_warehouse_fact_distinct_shares_the_range_shuffle(spark, inputs):
    from pyspark.sql import functions as F

    from starmart.operators.keys import sort_key
    events = music.stage_log(inputs["listen_log"]).where(F.col("ts").isNotNull())
    order = sort_key(["ts", "sessionId", "level"], nulls_last=False)
    rows = events.select("ts", "sessionId", "level").repartitionByRange(*order).distinct()
    plan = plan_of(rows, "simple")
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in plan
