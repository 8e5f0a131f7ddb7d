"""Properties: results do not depend on the session time zone or on input partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.keys import dense_sequence, sort_key
from starmart.operators.loads import pick_per_key
from starmart.plans import music, music_reports
from starmart.sources.tables import read_table
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_time_results_ignore_session_zone(spark):
    log = read_table(spark, data_dir("odd"), "listen_log")
    queries = {
        "time": lambda: music.dim_time_millis(log),
        "seconds": lambda: music.dim_time_seconds(log),
        "hours": lambda: music_reports.plays_by_hour_of_day(music.songplays_rows(log, read_table(
            spark, data_dir("odd"), "song_catalog"))),
        "days": lambda: music_reports.daily_active_listeners_approx(log),
    }
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {k: _rows(q()) for k, q in queries.items()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for name, q in queries.items():
            assert _rows(q()) == utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lookup_keeps_one_row_per_accepted_play(spark):
    root = data_dir("odd")
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    assert music.songplays_matched(log, catalog).count() == music.accepted_plays(log).count()


def test_reductions_ignore_partitioning(spark):
    log = read_table(spark, data_dir("odd"), "listen_log")
    base = _rows(music.dim_users_latest(log))
    for parts in (1, 7):
        assert _rows(music.dim_users_latest(log.repartition(parts))) == base


rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(-3, 3),
                                   st.sampled_from(["a", "b", "c"])), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_dense_sequence_property(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, t int, v string").repartition(parts)
    got = sorted((r.id, r.k, r.t, r.v) for r in
                 dense_sequence(df, sort_key(["k", "t", "v"]), "id", 5, partitions=parts).collect())
    assert [g[0] for g in got] == list(range(5, 5 + len(rows)))
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    assert [(k, t, v) for _, k, t, v in got] == ordered


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_pick_per_key_property(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = {r.k: (r.t, r.v) for r in pick_per_key(df, ["k"], ["t"], ["t", "v"]).collect()}
    want = {}
    for k, t, v in rows:
        if k not in want or (t, v) < want[k]:
            want[k] = (t, v)
    assert got == want
