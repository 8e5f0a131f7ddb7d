"""Appends, later matches, erasure and reference checks, on small invented stars."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans import maintenance, music, star_jobs
from tests.music_rows import make_catalog, make_log


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_reference_check_finds_an_orphan_and_a_repeat(spark):
    fact = spark.createDataFrame([(1, "S1", "A1", 1500), (1, "S1", "A1", 2500), (2, None, None, 2999), (3, "S2", "A1", 2000)],
                                 "user_id int, song_id string, artist_id string, start_time long")
    users = spark.createDataFrame([(1, "free"), (1, "paid"), (2, "free")], "user_id int, level string")
    songs = spark.createDataFrame([("S1",), ("S2",), ("S3",)], "song_id string")
    artists = spark.createDataFrame([("A1",), (None,), (None,)], "artist_id string")
    seconds = spark.createDataFrame([(1000,), (2000,)], "ms long").select(music.epoch_ms_to_second("ms").alias("start_time"))
    found = {r.reference: tuple(r)[1:] for r in maintenance.star_reference_check(fact, users, songs, artists, seconds).collect()}
    assert found == {"users": (4, 0, 1, 2, False), "songs": (4, 1, 0, 0, True), "artists": (4, 1, 0, 0, True), "time": (4, 0, 0, 0, True)}
    empty = maintenance.star_reference_check(fact.where("false"), users, songs, artists, seconds).collect()
    assert len(empty) == 4 and all(tuple(r)[1:] == (0, 0, 0, 0, True) for r in empty)


def test_match_suggestions_take_the_nearest_entry(spark):
    log = make_log(spark, [{"song": " SONG ", "length": 100.4}, {"song": " SONG ", "length": 100.4}, {"song": "song", "length": 98.5}, {"song": "Song"},
                           {"song": "So ng", "length": 100.4}, {"song": None}, {"song": "tie", "length": 50.0}])
    catalog = make_catalog(spark, [{"song_id": "S1"}, {"song_id": "S2", "duration": 100.9}, {"song_id": "S3", "duration": 97.5},
                                   {"song_id": "S5", "title": "Tie", "duration": 51.0}, {"song_id": "S4", "title": "Tie", "duration": 49.0}])
    found = maintenance.catalog_match_suggestions(log, catalog)
    assert rows(found) == [("Artist", " SONG ", Decimal("100.40000"), "S1", "A1", Decimal("0.40000"), 2), ("Artist", "song", Decimal("98.50000"), "S3", "A1", Decimal("1.00000"), 1),
                           ("Artist", "tie", Decimal("50.00000"), "S4", "A1", Decimal("1.00000"), 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_late_records_match_only_plays_without_a_song(spark, scratch):
    log = make_log(spark, [{"ts": 1}, {"ts": 2, "song": "Late"}, {"ts": 3, "song": "Never"}, {"ts": 4, "song": None}])
    first = make_catalog(spark, [{"song_id": "S5"}])
    later = make_catalog(spark, [{"song_id": "S1", "year": 1999}, {"song_id": "S5", "title": "Late", "year": 1999}, {"song_id": "S6", "title": "Late", "year": 1999}])
    star = maintenance.late_catalog_rematch(spark, log, first, later, scratch)
    assert [(r.songplay_id, r.song_id) for r in star["songplays"].orderBy("songplay_id").collect()] == [(1, "S5"), (2, "S6"), (3, None), (4, None)]
    assert star["newly_matched"].count() == 1
    assert [r.title for r in star["songs"].orderBy("song_id").collect()] == ["Song", "Song", "Late"]
    again = maintenance.rematch_plays(star["unmatched"], star["songs"], star["artists"])
    assert rows(again) == rows(star["unmatched"])


def test_batches_are_appended_without_touching_stored_files(spark, scratch):
    catalog = make_catalog(spark, [{"song_id": "S1"}, {"song_id": "S2", "title": "Other"}])
    october = make_log(spark, [{"ts": 5000}, {"ts": 5000}, {"ts": 1000, "userId": "8"}])
    november = make_log(spark, [{"ts": 5000}, {"ts": 500, "level": "paid"}, {"ts": 700, "userId": ""}])
    database = "append_" + scratch.rsplit("-", 1)[-1].lower()
    maintenance.create_database(spark, database, scratch)
    assert maintenance.append_star_batch(spark, october, catalog, database) == {"songplays": 2, "users": 2, "songs": 2, "artists": 1, "time": 2}
    stored, files = rows(spark.table(f"{database}.songplays")), set(spark.table(f"{database}.songplays").inputFiles())
    assert maintenance.append_star_batch(spark, november, catalog, database) == {"songplays": 2, "users": 1, "songs": 0, "artists": 0, "time": 1}
    fact = spark.table(f"{database}.songplays")
    assert files < set(fact.inputFiles()) and set(stored) < set(rows(fact))
    assert [(r.songplay_id, r.start_time) for r in fact.orderBy("songplay_id").collect()] == [(0, 1000), (1, 5000), (2, 500), (3, 5000)]
    assert spark.table(f"{database}.staging_events").count() == 3


def test_erased_listeners_are_in_no_current_file(spark, scratch):
    log = make_log(spark, [{"ts": 1}, {"ts": 2, "userId": "8"}, {"ts": 3, "userId": "9"}, {"ts": None, "userId": "8"}, {"page": "Cancel", "auth": "Cancelled", "userId": "8"},
                           {"ts": 4, "userId": "8"}, {"auth": "Cancelled", "userId": "", "page": "Home"}, {"auth": "Cancelled", "userId": "12", "page": "Home"}])
    tables = star_jobs.row_star_load(spark, log, make_catalog(spark, [{"song_id": "S1"}]), f"{scratch}/star")
    before = tables["songplays"].where("user_id != 8")
    kept, removed = maintenance.erase_listeners(tables, maintenance.cancelled_listeners(log), f"{scratch}/once")
    assert removed == {"songplays": 2, "users": 1, "quarantine": 1}
    assert rows(kept["songplays"]) == rows(before) and rows(kept["time"]) == rows(tables["time"])
    for name, key in (("songplays", "user_id"), ("users", "user_id"), ("quarantine", "userId")):
        assert spark.read.parquet(*kept[name].inputFiles()).where(F.col(key) == 8).count() == 0
    again, removed = maintenance.erase_listeners(kept, maintenance.cancelled_listeners(log), f"{scratch}/twice")
    assert set(removed.values()) == {0} and rows(again["songplays"]) == rows(kept["songplays"])


def test_sessions_are_restored_only_between_equal_neighbours(spark, scratch):
    hour = maintenance.HOUR_MS
    known = [(0, 1), (5 * hour, 1), (5 * hour + 10, 2), (9 * hour, 2), (9 * hour, 3)]
    open_lines = {1: 1, 4 * hour: 1, 5 * hour: 1, 5 * hour + 5: None, 5 * hour + 10: 2, 7 * hour: None, 9 * hour: None, 10 * hour: None}
    lines = [{"ts": t, "sessionId": s} for t, s in known] + [{"ts": t, "sessionId": None} for t in open_lines]
    lines += [{"ts": 1, "sessionId": None}, {"ts": None, "sessionId": None}, {"ts": 1, "sessionId": None, "userId": "x"}, {"ts": 1, "sessionId": None, "userId": "8"}]
    log = make_log(spark, lines)
    rows = maintenance.missing_sessions_restored(log, scratch).collect()
    assert sorted((r.user_id, r.ts, r.session_id) for r in rows if r.user_id == 7) == sorted([(7, t, s) for t, s in open_lines.items()] + [(7, 1, 1)])
    assert [r.session_id for r in rows if r.user_id == 8] == [None]
    assert spark.read.parquet(f"{scratch}/log").count() == log.count()
    assert {r.restored: r.lines for r in spark.read.parquet(f"{scratch}/counts").collect()} == {True: 5, False: 5}


def test_builds_are_compared_by_day(spark):
    """A repeated play with a song of two catalogue ids: the builds count it differently."""
    log = make_log(spark, [{}, {}, {"page": "Home", "song": None}])
    catalog = make_catalog(spark, [{"song_id": "S1"}, {"song_id": "S2"}])
    rows = {r.build: (r.songplays, r.matched, r.listeners, r.songs) for r in maintenance.star_build_comparison(log, catalog).collect()}
    assert rows == {"row": (2, 2, 1, 1), "warehouse": (3, 2, 1, 2), "lake": (4, 4, 1, 2), "hourly": (4, 4, 1, 2)}
