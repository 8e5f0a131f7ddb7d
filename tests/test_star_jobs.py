"""Jobs that write tables: reruns, replays, modes and read-backs on the small tables."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.layout import append_by_position, create_database, create_table
from starmart.operators.quality import QualityCheckError
from starmart.operators.tables import VersionedTable
from starmart.plans import load_jobs, music, star_jobs
from starmart.schemas import LAKE_TABLES, ROW_TABLES
from starmart.sources.files import read_parquet_footers, write_parquet, write_parquet_folders
from starmart.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd_inputs(spark):
    root = data_dir("odd")
    return read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_row_star_load_twice_keeps_dimensions_and_continues_ids(spark, scratch, odd_inputs):
    log, catalog = odd_inputs
    first = star_jobs.row_star_load(spark, log, catalog, scratch)
    expected_fact = music.songplays_lookup(log, catalog)
    assert _rows(first["songplays"]) == _rows(expected_fact)
    assert _rows(first["songs"]) == _rows(music.dim_songs_first(catalog))
    assert _rows(first["artists"]) == _rows(music.dim_artists_first(catalog))
    assert _rows(first["users"]) == _rows(music.dim_users_latest(log))
    assert _rows(first["time"]) == _rows(music.dim_time_millis(log))
    n = first["songplays"].count()
    assert first["quarantine"].where("ts is not null and userId is not null").count() == 0
    assert first["quarantine"].count() + n == music.plays(log).count()

    second = star_jobs.row_star_load(spark, log, catalog, scratch)
    for name in ("songs", "artists", "users", "time"):
        assert _rows(second[name]) == _rows(first[name]), name
    fact = second["songplays"]
    assert fact.count() == 2 * n
    again = fact.where(F.col("songplay_id") > n).withColumn("songplay_id", F.col("songplay_id") - n)
    assert _rows(again) == _rows(first["songplays"])


def test_songplay_ids_append_equals_one_load(spark, scratch, odd_inputs):
    log, catalog = odd_inputs
    got = load_jobs.songplay_ids_append(spark, log, catalog, 1763164800000, scratch)
    assert _rows(got) == _rows(music.songplays_lookup(log, catalog))


def test_users_upsert_level_equals_latest_users(spark):
    root = data_dir("odd")
    got = load_jobs.run_users_upsert_level(spark, root)
    assert _rows(got) == _rows(music.dim_users_latest(read_table(spark, root, "listen_log")))


def test_lake_build_writes_partitioned_tables_with_unique_ids(spark, scratch, odd_inputs):
    log, catalog = odd_inputs
    tables = star_jobs.lake_star_build(spark, log, catalog, scratch)
    fact = tables["songplays"]
    stats = fact.agg(F.count(F.lit(1)), F.count_distinct("songplay_id"), F.count_if(F.col("songplay_id").isNull()))
    rows, distinct, nulls = stats.first()
    assert rows == distinct and nulls == 0
    assert _rows(fact, ["songplay_id"]) == _rows(music.songplays_partitioned_rows(log, catalog))
    assert dict(fact.dtypes)["year"] == "int" and dict(fact.dtypes)["month"] == "int"
    report = {r.table_name: r for r in star_jobs.output_validation_report(spark, scratch).collect()}
    assert set(report) == set(LAKE_TABLES)
    assert all(r.schema_ok for r in report.values())
    assert report["songs"].rows == music.dim_songs_distinct(catalog).count()
    assert report["time"].rows == music.dim_time_millis(log).count()
    weekdays = {r[0] for r in tables["time"].select("weekday").distinct().collect()}
    assert weekdays <= set(range(1, 8))


def test_report_checks_every_file_of_a_table_in_folders(spark, scratch):
    for name, spec in LAKE_TABLES.items():
        empty = spark.createDataFrame([], spec.schema)
        if name != "songs":
            row = [None if f.name not in spec.partition_by else 1 for f in spec.schema.fields]
            write_parquet(empty.union(spark.createDataFrame([tuple(row)], spec.schema)), f"{scratch}/{name}", spec.partition_by)
    songs = spark.range(40).selectExpr("concat('S', id) song_id", "'t' title", "cast(1 as decimal(18,5)) duration",
                                       "if(id = 7, null, cast(id % 3 as int)) year", "if(id = 9, '', concat('A/', id)) artist_id")
    write_parquet_folders(songs, f"{scratch}/songs", ("year", "artist_id"))
    files = read_parquet_footers(spark, f"{scratch}/songs")
    assert files.count() == 40 and files.select("columns").distinct().count() == 1
    report = {r.table_name: r for r in star_jobs.output_validation_report(spark, scratch).collect()}
    assert [(r.rows, r.schema_ok) for r in report.values()] == [(1, True), (40, True), (1, True), (1, True), (1, True)]
    assert report["songs"].columns == 5
    songs.limit(1).select("song_id").write.parquet(f"{scratch}/songs/year=5/artist_id=B")
    songs_row = star_jobs.output_validation_report(spark, scratch).where("table_name = 'songs'").first()
    assert (songs_row.rows, songs_row.schema_ok) == (41, False)


def test_day_slice_replaces_only_its_date(spark, scratch, odd_inputs):
    log, _ = odd_inputs
    staging = f"{scratch}/staging"
    day1, day2 = dt.date(2025, 11, 15), dt.date(2025, 11, 16)
    a = star_jobs.stage_log_day_slice(spark, log, day1, staging).count()
    b = star_jobs.stage_log_day_slice(spark, log, day2, staging).count()
    star_jobs.stage_log_day_slice(spark, log, day1, staging)
    counts = {r.run_date: r[1] for r in spark.read.parquet(staging).groupBy("run_date").count().collect()}
    assert counts == {day1: a, day2: b}
    assert a == log.where(F.col("source_file") == star_jobs.day_file(day1)).count()


def test_hourly_refresh_is_repeatable_and_replaces(spark, scratch):
    root = data_dir("sf0.01")
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    day = dt.date(2025, 11, 15)
    fact1, report = star_jobs.hourly_star_refresh(spark, log, catalog, day, scratch)
    rows1 = _rows(fact1)
    assert all(r.passed for r in report.collect())
    fact2, _ = star_jobs.hourly_star_refresh(spark, log, catalog, day, scratch)
    assert _rows(fact2) == rows1
    staged = star_jobs.stage_log_day_slice(spark, log, day, f"{scratch}/s2").drop("run_date")
    assert _rows(fact2) == _rows(music.hashed_fact(staged, music.stage_catalog(catalog)))
    users = spark.read.parquet(f"{scratch}/users")
    assert _rows(users) == _rows(music.users_distinct_of_events(staged))


def test_hourly_refresh_rejects_and_counts_plays_without_a_key(spark, scratch):
    # The odd tables hold a play with no session on this date.
    root = data_dir("odd")
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    fact, report = star_jobs.hourly_star_refresh(spark, log, catalog, dt.date(2025, 11, 15), scratch)
    assert fact.where("songplay_id is null or session_id is null").count() == 0 and all(r.passed for r in report.collect())
    counts = {r.reasons: r.plays for r in spark.read.parquet(f"{scratch}/rejected_counts").collect()}
    assert counts["null_sessionId"] > 0
    assert sum(counts.values()) == spark.read.parquet(f"{scratch}/rejected_plays").count()


def test_hourly_refresh_fails_after_reporting_every_check(spark, scratch, monkeypatch):
    # The refresh rejects plays without a key, so a fact without keys is made up here.
    root = data_dir("odd")
    keyed = music.hashed_fact
    monkeypatch.setattr(music, "hashed_fact", lambda *staged: keyed(*staged).withColumn("songplay_id", F.lit(None).cast("string")))
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    with pytest.raises(QualityCheckError, match="fact_null_id"):
        star_jobs.hourly_star_refresh(spark, log, catalog, dt.date(2025, 11, 15), scratch)
    report = {r.check: r.passed for r in spark.read.parquet(f"{scratch}/quality_report").collect()}
    assert report["fact_null_id"] is False and len(report) == 5


def test_dimension_modes(spark, scratch):
    users = music.dim_users_distinct(read_table(spark, data_dir("odd"), "listen_log"))
    for mode, copies in (("truncate", 1), ("delete-load", 1), ("append", 2)):
        path = f"{scratch}/{mode}"
        load_jobs.load_dimension(users, path, mode)
        load_jobs.load_dimension(users, path, mode)
        assert spark.read.parquet(path).count() == copies * users.count()
    path = f"{scratch}/truncate"
    before = spark.read.parquet(path).count()
    with pytest.raises(ValueError):
        load_jobs.load_dimension(users, path, "upsert")
    assert spark.read.parquet(path).count() == before


def test_songs_insert_ignore_stored_rows_win_and_rerun_is_noop(spark, scratch):
    catalog = read_table(spark, data_dir("odd"), "song_catalog")
    stored = VersionedTable(spark, f"{scratch}/songs", ROW_TABLES["songs"].schema)
    stored.replace(music.dim_songs_first(catalog.where(F.col("year") == 0)))
    before = _rows(stored.read())
    batch = catalog.where((F.col("year") != 0) & F.col("song_id").isNotNull())
    once = _rows(load_jobs.songs_insert_ignore(stored, batch))
    twice = _rows(load_jobs.songs_insert_ignore(stored, batch))
    assert once == twice
    assert set(before) <= set(once)
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def test_colocated_layout_joins_without_shuffle(spark, scratch):
    root = data_dir("sf0.001")
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    fact = load_jobs.colocated_star_layout(spark, log, catalog, "layout_test", f"{scratch}/wh", buckets=4)
    assert _rows(fact) == _rows(music.songplays_all_pages(log, catalog))
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED layout_test.songplays").collect()}
    assert detail.get("Num Buckets") == "4" and "artist_id" in detail.get("Bucket Columns", "")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("layout_test.songplays").join(spark.table("layout_test.artists"), "artist_id")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        plan = out.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_star_export_database_round_trip(spark):
    root = data_dir("odd")
    got = load_jobs.run_star_export_database(spark, root)
    assert _rows(got) == _rows(music.dim_users_latest(read_table(spark, root, "listen_log")))


def test_expectation_checks_enforce(spark):
    root = data_dir("odd")
    report = star_jobs.run_expectation_checks(spark, root)
    assert {r.check for r in report.collect()} == {
        "fact_null_id", "users_null_id", "songs_null_id", "artists_null_id", "time_null_start"}
    if not all(r.passed for r in report.collect()):
        with pytest.raises(QualityCheckError):
            star_jobs.run_expectation_checks(spark, root, enforce=True)


def test_songplays_partitioned_ids_are_stored_once(spark):
    root = data_dir("odd")
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    fact = star_jobs.run_songplays_partitioned(spark, root)
    first = _rows(fact)
    assert first == _rows(fact)  # read twice from storage: the same ids
    assert _rows(fact, ["songplay_id"]) == _rows(music.songplays_partitioned_rows(log, catalog))
    ids = [r.songplay_id for r in fact.collect()]
    assert len(ids) == len(set(ids)) and None not in ids


def test_later_load_matches_stored_songs(spark, scratch, odd_inputs):
    log, catalog = odd_inputs
    star_jobs.row_star_load(spark, log.where("false"), catalog, scratch)
    later = star_jobs.row_star_load(spark, log, catalog.where("false"), scratch)
    assert _rows(later["songplays"]) == _rows(music.songplays_lookup(log, catalog))


def test_restaging_an_empty_day_leaves_no_old_rows(spark, scratch, odd_inputs):
    log, _ = odd_inputs
    day, next_day = dt.date(2025, 11, 15), dt.date(2025, 11, 16)
    kept = star_jobs.stage_log_day_slice(spark, log, next_day, scratch + "/s").count()
    assert star_jobs.stage_log_day_slice(spark, log, day, scratch + "/s").count() > 0
    assert star_jobs.stage_log_day_slice(spark, log.where("false"), day, scratch + "/s").count() == 0
    assert spark.read.parquet(scratch + "/s").count() == kept


# Made-up plays and records for the tests below.
LOG_ROW = {"artist": "Band", "song": "Song", "length": 200.4, "page": "NextSong", "ts": 1763164800123, "userId": "7",
           "sessionId": 5, "itemInSession": 1, "level": "free", "firstName": "Ann", "lastName": "Lee", "gender": "F",
           "location": "Here", "userAgent": "agent", "auth": "Logged In", "method": "PUT", "registration": 1.0,
           "status": 200, "source_file": "log_data/2025/11/2025-11-15-events.json"}
RECORD = ("S1", 1, "A1", None, None, "Town", "Band", "Song", 199.6, 2001, "song_data/A/A/A/S1.json")


def _made_up(spark, *changes):
    log = spark.createDataFrame([{**LOG_ROW, **c} for c in changes], music.LOG_JSON_DDL + ", source_file string")
    return log, spark.createDataFrame([RECORD], music.CATALOG_JSON_DDL + ", source_file string")


def _database(scratch):
    return "t_" + scratch.rsplit("-", 1)[-1].lower()


def test_quarantine_holds_reasons_and_both_sides_are_counted(spark, scratch):
    log, _ = _made_up(spark, {}, {"ts": None, "userId": ""}, {"sessionId": None}, {"page": "Home", "ts": None})
    for _ in range(2):  # a rerun replaces both tables
        tables = star_jobs.quarantine_plays(log, scratch)
        assert _rows(tables["quarantine"].select("user_text", "reasons")) == [("", "null_ts,null_user"), ("7", "null_session")]
        assert _rows(tables["counts"]) == [("accepted_plays", 1), ("quarantine", 2)]


def test_warehouse_load_fills_every_table(spark, scratch):
    log, catalog = _made_up(spark, {}, {}, {"page": "Home", "song": None, "artist": None, "length": None, "ts": 1763164801000},
                            {"userId": "", "ts": 1763164802000})
    db = _database(scratch)
    for _ in range(2):  # a rerun leaves one copy
        fact = load_jobs.warehouse_star_load(spark, log, catalog, db, scratch, buckets=3)
        assert _rows(fact) == [
            (0, 1763164800123, 7, "free", "S1", "A1", 5, "Here", "agent"),
            (1, 1763164801000, 7, "free", None, None, 5, "Here", "agent")]
    counts = {t: spark.table(f"{db}.{t}").count() for t in ("staging_events", "staging_songs", "users", "songs", "artists", "time")}
    assert counts == {"staging_events": 4, "staging_songs": 1, "users": 1, "songs": 1, "artists": 1, "time": 3}
    layout = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {db}.songplays").collect()}
    assert layout["Num Buckets"] == "3" and layout["Bucket Columns"] == "[`artist_id`]"


def test_append_by_position_ignores_names_and_keeps_rows(spark, scratch):
    db = _database(scratch)
    create_database(spark, db, scratch)
    create_table(spark, f"{db}.pairs", StructType.fromDDL("a int, b string"))
    append_by_position(spark.createDataFrame([(1, "x")], "a int, b string"), f"{db}.pairs")
    append_by_position(spark.createDataFrame([(2, "y")], "b int, a string"), f"{db}.pairs")
    assert _rows(spark.table(f"{db}.pairs")) == [(1, "x"), (2, "y")]


def test_reset_leaves_empty_tables(spark, scratch):
    log, catalog = _made_up(spark, {}, {"userId": "8"})
    report = load_jobs.star_tables_reset(spark, log, catalog, _database(scratch), scratch)
    assert _rows(report.select("table_name", "rows_loaded", "rows_after_reset")) == [
        ("artists", 1, 0), ("songplays", 2, 0), ("songs", 1, 0), ("time", 1, 0), ("users", 2, 0)]


def test_whole_second_match_and_plays_without_song(spark):
    log, catalog = _made_up(spark, {"length": 200.4}, {"length": 200.6, "ts": 1763164800124}, {"song": None, "ts": 1763164800125})
    got = _rows(music.songplays_all_pages(log, catalog).select("start_time", "song_id"))
    assert got == [(1763164800123, "S1"), (1763164800124, None), (1763164800125, None)]


def test_repeated_lines_are_counted_with_nulls_equal(spark):
    log, _ = _made_up(spark, {"song": None}, {"song": None}, {"song": ""}, {"song": "null"})
    assert _rows(music.duplicate_event_report(log)) == [(LOG_ROW["source_file"], 4, 3, 1)]
