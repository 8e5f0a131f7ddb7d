"""Histories, retention and songs heard together, on small invented logs."""

import datetime as dt
from collections import Counter
from itertools import permutations

import pytest

from starmart.plans import listeners
from tests.music_rows import make_log

HOUR = listeners.HOUR_MS


def test_history_keeps_one_row_per_period(spark):
    levels = ["free", "free", "paid", "paid", "free"]
    plays = [{"ts": i * HOUR // 2, "level": level} for i, level in enumerate(levels)] + [{"ts": 0, "level": "free"}]
    plays += [{"ts": 5, "userId": "8", "lastName": None}, {"ts": 9 * HOUR, "userId": "8", "lastName": None}, {"ts": 10 * HOUR, "userId": "8", "lastName": "New"}]
    plays += [{"ts": None}, {"userId": ""}, {"page": "Home", "level": "paid", "ts": 1}]
    rows = sorted(tuple(r) for r in listeners.dim_users_history(make_log(spark, plays)).collect())
    assert rows == [(7, 1, "Ann", "Lee", "F", "free", 0, HOUR, 3), (7, 2, "Ann", "Lee", "F", "paid", HOUR, 2 * HOUR, 2), (7, 3, "Ann", "Lee", "F", "free", 2 * HOUR, None, 1),
                    (8, 1, "Ann", None, "F", "free", 5, 10 * HOUR, 2), (8, 2, "Ann", "New", "F", "free", 10 * HOUR, None, 1)]


def test_history_spreads_a_busy_listener_over_partitions(spark):
    """No shuffle that carries single plays may be keyed by the user alone."""
    plan = listeners.dim_users_history(make_log(spark, [{}]))._jdf.queryExecution().executedPlan().toString()
    first = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line][-1]
    assert "userId" in first and "hour" in first


def test_retention_starts_at_a_share_of_one(spark):
    monday = int(dt.datetime(2025, 10, 6, tzinfo=dt.timezone.utc).timestamp() * 1000)
    week = 7 * 24 * HOUR
    plays = [{"userId": u, "ts": monday + w * week} for u, w in (("1", 0), ("1", 0), ("1", 2), ("2", 0), ("3", 1), ("3", 2))] + [{"userId": "4", "ts": monday - 1}]
    rows = sorted(tuple(r) for r in listeners.listener_retention(make_log(spark, plays)).collect())
    first, second, before = dt.date(2025, 10, 6), dt.date(2025, 10, 13), dt.date(2025, 9, 29)
    assert rows == [(before, 0, 1, 1, 1.0), (first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0), (second, 1, 1, 1, 1.0)]


@pytest.mark.parametrize("part", [3, 500])
def test_songs_heard_together(spark, monkeypatch, part):
    """One song is in every session, one session holds every song, and lines repeat."""
    monkeypatch.setattr(listeners, "PART_SONGS", part)
    sessions = {s: {("hot", "song")} | {(f"a{(s * k) % 5}", f"s{(s + k) % 7}") for k in range(s % 6)} for s in range(20)}
    sessions[99] = set().union(*sessions.values()) | {("É", "x"), ("z", "x")}
    sessions[100] = {("alone", "x")}
    plays = [{"sessionId": s, "artist": a, "song": t} for s, songs in sessions.items() for a, t in songs] * 2 + [{"sessionId": None}, {"song": None, "sessionId": 100}]
    shared = Counter(p for songs in sessions.values() for p in permutations(songs, 2))
    expected = []
    for song in {a for a, _ in shared}:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == song)[:10]
        expected += [(*song, rank, *other, -n) for rank, (n, other) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in listeners.songs_heard_together(make_log(spark, plays)).collect()) == sorted(expected)


def test_dashboard_cube_keeps_unknown_values_apart_from_subtotals(spark):
    """Plays invented for the test: two listeners, one of unknown gender, in two regions."""
    fact = spark.createDataFrame([(0, "free", 1, "S1", "Here, XX"), (0, "free", 1, "S1", "Here, XX"), (0, "paid", 1, None, "There, YY"), (0, "free", 2, "S1", None)],
                                 "start_time long, level string, user_id int, song_id string, location string")
    users = spark.createDataFrame([(1, "F"), (2, None)], "user_id int, gender string")
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in listeners.listening_dashboard_cube(fact, users).collect()}
    assert rows["month,region,gender,level", None, None, None, None] == (4, 2, 1)
    assert rows["month,region,level", None, None, None, None] == (1, 1, 1) and rows["month,region,level", None, None, "F", None] == (3, 1, 1)
    assert rows["", "1970-01", "XX", "F", "free"] == (2, 1, 1) and rows["", "1970-01", "YY", "F", "paid"] == (1, 1, 0)
    assert len({r[0] for r in rows}) == 16


def test_only_plays_of_hours_with_several_states_are_put_in_order(spark):
    log = make_log(spark, [{"ts": 0}, {"ts": 1}, {"ts": 3_600_000}, {"ts": 3_600_001, "level": "paid"}, {"ts": 3_600_002}])
    history = listeners.dim_users_history(log)
    assert "LeftSemi" in history._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.version, r.level, r.valid_from, r.plays) for r in history.orderBy("version").collect()] == [
        (1, "free", 0, 3), (2, "paid", 3_600_001, 1), (3, "free", 3_600_002, 1)]
