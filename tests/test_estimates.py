"""Sketch-based reports stay within their allowed error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import music_reports, travel
from starmart.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_listener_estimates(spark, scale):
    log = read_table(spark, data_dir(scale), "listen_log")
    est = {r.date: (r.plays, r.listeners_estimate) for r in music_reports.daily_active_listeners_approx(log).collect()}
    plays = log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    day = F.to_date(F.timestamp_millis("ts"))
    exact = {r[0]: (r[1], r[2]) for r in plays.groupBy(day).agg(
        F.count(F.lit(1)), F.count_distinct(F.when(F.col("userId") != "", F.col("userId")))).collect()}
    assert est.keys() == exact.keys()
    errors = []
    for d, (n, users) in exact.items():
        assert est[d][0] == n
        errors.append(abs(est[d][1] - users) / max(users, 1))
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_session_length_quantiles(spark):
    log = read_table(spark, data_dir("sf0.01"), "listen_log")
    plays = sorted(r.plays for r in music_reports.session_summary(log).collect())
    n = len(plays)
    for r in music_reports.session_length_quantiles_approx(log).collect():
        assert r.sessions == n
        ranks = [i + 1 for i, v in enumerate(plays) if v == r.plays_estimate]
        assert ranks, r
        assert any(abs(k - r.p * n) <= 0.01 * n + 1 for k in ranks), r


def test_travellers_per_port_estimates(spark):
    arrivals = read_table(spark, data_dir("sf0.01"), "arrivals")
    est = {r.i94port: (r.arrivals, r.travellers_estimate)
           for r in travel.distinct_travelers_per_port_approx(arrivals).collect()}
    rows = arrivals.where(F.col("i94port").isNotNull() & F.col("admnum").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in rows.groupBy("i94port").agg(
        F.count(F.lit(1)), F.count_distinct("admnum")).collect()}
    assert est.keys() == exact.keys()
    for port, (n, distinct) in exact.items():
        assert est[port][0] == n
        if distinct < 100:
            assert est[port][1] == distinct, port
        else:
            assert abs(est[port][1] - distinct) <= 0.05 * distinct, port
