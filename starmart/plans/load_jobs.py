"""Table loads: query tables, warehouse layout, dimension modes, keyed merges, resets, export."""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.layout import (
    append_by_position,
    create_database,
    create_table,
    save_bucketed,
    save_table,
    write_query_table,
)
from starmart.operators.loads import load_mode
from starmart.operators.tables import VersionedTable
from starmart.plans import music, session_tables
from starmart.plans.star_jobs import append_songplays, row_star_load
from starmart.schemas import ROW_TABLES
from starmart.session import work_path
from starmart.sources.files import write_csv_quoted
from starmart.sources.jdbc import read_jdbc_ranges, write_jdbc
from starmart.sources.tables import read_table

logger = logging.getLogger(__name__)

# --------------------------------------------------------------------------- session query tables


def session_query_tables_load(spark: SparkSession, events: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the event extract as quoted CSV and the three query tables, clustered by key.

    Returns the tables read back, plus ``counts``: rows of the input and of the extract.
    """
    extract = session_tables.event_extract(events, keep_order_columns=True)
    write_csv_quoted(extract.select(*session_tables.EXTRACT_COLUMNS), f"{out}/event_extract")
    write_query_table(session_tables.song_history_table(extract), f"{out}/song_history",
                      ["sessionId"], ["itemInSession"])
    write_query_table(session_tables.user_activity_table(extract), f"{out}/user_activity",
                      ["userId", "sessionId"], ["itemInSession"])
    write_query_table(session_tables.users_per_song_table(extract), f"{out}/users_per_song", ["song"], ["user"])
    counts = events.agg(F.count(F.lit(1)).alias("input_rows"),
                        F.count_if(F.col("artist").isNotNull() & (F.col("artist") != "")).alias("extract_rows"))
    return {
        "song_history": spark.read.parquet(f"{out}/song_history"),
        "user_activity": spark.read.parquet(f"{out}/user_activity"),
        "users_per_song": spark.read.parquet(f"{out}/users_per_song"),
        "counts": counts,
    }


# --------------------------------------------------------------------------- warehouse layout

def colocated_star_layout(spark: SparkSession, log: DataFrame, catalog: DataFrame, database: str,
                          location: str, buckets: int | None = None) -> DataFrame:
    """Save the warehouse star with fact, songs and artists bucketed on artist_id and sorted.

    There are as many buckets as the session has shuffle partitions, unless ``buckets`` says otherwise. Returns the fact read back from its table.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_database(spark, database, location)
    fact = music.songplays_all_pages(log, catalog)
    save_bucketed(fact, f"{database}.songplays", buckets, "artist_id", ["start_time"])
    save_bucketed(music.dim_songs_distinct(catalog), f"{database}.songs", buckets, "artist_id", ["song_id"])
    save_bucketed(music.dim_artists_distinct(catalog), f"{database}.artists", buckets, "artist_id", ["artist_id"])
    save_table(music.dim_users_distinct(log), f"{database}.users")
    save_table(music.dim_time_millis(log), f"{database}.time")
    return spark.table(f"{database}.songplays")


# --------------------------------------------------------------------------- dimension load modes

def load_dimension(df: DataFrame, path: str, mode: str) -> None:
    """Replace (``delete-load``, ``truncate``) or append (``append``) a dimension table.

    The mode is validated before anything is written.
    """
    writer_mode = load_mode(mode)
    df.write.mode(writer_mode).parquet(path)


# --------------------------------------------------------------------------- keyed merges

def songs_insert_ignore(stored: VersionedTable, batch_catalog: DataFrame) -> DataFrame:
    """Insert the first record of each batch song id not yet stored; stored rows always win."""
    current = stored.read()
    first = music.dim_songs_first(batch_catalog)
    new = first.join(current.select("song_id"), "song_id", "left_anti")
    stored.append(new)
    return stored.read()


def songplay_ids_append(spark: SparkSession, log: DataFrame, catalog: DataFrame, cutoff_ms: int,
                        out: str) -> DataFrame:
    """Store the fact's plays before ``cutoff_ms``, then append the later ones numbered after the stored max."""
    matched = music.songplays_matched(log, catalog)
    table = VersionedTable(spark, f"{out}/songplays", ROW_TABLES["songplays"].schema)
    append_songplays(table, matched.where(F.col("ts") < cutoff_ms))
    return append_songplays(table, matched.where(F.col("ts") >= cutoff_ms))


# --------------------------------------------------------------------------- reset

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def reset_star_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the namespace, drop the star tables if present and create them empty."""
    if not _NAME.match(database):
        raise ValueError(f"bad database name {database!r}")
    create_database(spark, database, location)
    names = []
    for name, spec in ROW_TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({spec.ddl}) USING parquet")
        names.append(f"{database}.{name}")
    return names


def star_tables_reset(spark: SparkSession, log: DataFrame, catalog: DataFrame, database: str,
                      location: str) -> DataFrame:
    """Load the star into the catalogue, reset it, and report rows before and after the reset."""
    tables = row_star_load(spark, log, catalog, f"{location}/load")
    reset_star_tables(spark, database, f"{location}/db")
    for name in ROW_TABLES:
        tables[name].write.insertInto(f"{database}.{name}", overwrite=True)
    loaded = {name: spark.table(f"{database}.{name}").count() for name in ROW_TABLES}
    reset_star_tables(spark, database, f"{location}/db")
    parts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows_after_reset")).select(
        F.lit(name).alias("table_name"), F.lit(loaded[name]).cast("long").alias("rows_loaded"), "rows_after_reset",
        F.lit(len(spark.table(f"{database}.{name}").columns)).alias("columns")) for name in ROW_TABLES]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


# --------------------------------------------------------------------------- database export

def star_export_database(spark: SparkSession, users: DataFrame, url: str, table: str,
                         partitions: int = 4) -> DataFrame:
    """Replace ``table`` in a relational database with ``users`` and read it back in ranges."""
    write_jdbc(users, url, table, mode="overwrite", batch_size=1000)
    return read_jdbc_ranges(spark, url, table, "user_id", partitions)


# --------------------------------------------------------------------------- job entry points

def run_session_query_tables_load(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "session_events")
    tables = session_query_tables_load(spark, events, work_path(spark, "query_tables"))
    counts = tables["counts"].first()  # one row of two counts
    logger.info("session events: %d rows read, %d in the extract", counts["input_rows"], counts["extract_rows"])
    return tables["song_history"]


def run_colocated_star_layout(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    location = work_path(spark, "warehouse")
    database = "starmart_wh_" + location.rsplit("/", 1)[-1][:12]
    return colocated_star_layout(spark, log, catalog, database, location)


def run_dimension_mode_load(spark: SparkSession, root: str, mode: str = "truncate") -> DataFrame:
    load_mode(mode)  # an unknown mode fails before any work
    users = music.dim_users_distinct(read_table(spark, root, "listen_log"))
    path = work_path(spark, "users_dimension")
    load_dimension(users, path, mode)
    load_dimension(users, path, mode)
    return spark.read.parquet(path)


def run_songs_insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    catalog = read_table(spark, root, "song_catalog")
    stored = VersionedTable(spark, work_path(spark, "songs"), ROW_TABLES["songs"].schema)
    stored.replace(music.dim_songs_first(catalog.where(F.col("year") == 0)))
    batch = catalog.where((F.col("year") != 0) & F.col("song_id").isNotNull())
    songs_insert_ignore(stored, batch)
    return songs_insert_ignore(stored, batch)


CUTOFF = dt.datetime(2025, 11, 15, tzinfo=dt.timezone.utc)


def run_songplay_ids_append(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    cutoff_ms = int(CUTOFF.timestamp() * 1000)
    return songplay_ids_append(spark, log, catalog, cutoff_ms, work_path(spark, "songplays_append"))


def run_star_tables_reset(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    location = work_path(spark, "star_reset")
    database = "starmart_star_" + location.rsplit("/", 1)[-1][:12]
    return star_tables_reset(spark, log, catalog, database, location)


def run_star_export_database(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Export dim_users_latest; without a URL, an in-process database only this process sees."""
    users = music.dim_users_latest(read_table(spark, root, "listen_log"))
    if url is None:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("a cluster needs the URL of a database that all executors reach")
        url = "jdbc:derby:memory:starmart_" + work_path(spark, "jdbc").rsplit("/", 1)[-1][:12] + ";create=true"
    return star_export_database(spark, users, url, "USERS")


# --------------------------------------------------------------------------- warehouse star

def warehouse_star_load(spark: SparkSession, log: DataFrame, catalog: DataFrame, database: str,
                        location: str, buckets: int | None = None) -> DataFrame:
    """Stage both sources into typed tables, then fill the warehouse star with set-based loads.

    Staging is replaced on every run; the star's tables are created anew and filled by position. The fact, songs and artists are bucketed on
    artist_id and sorted (fact by start_time), so joins on artist read matching
    buckets without a shuffle; time has one row per second of any staged event.
    Returns the fact read back from its table.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_database(spark, database, location)
    save_table(music.stage_log(log), f"{database}.staging_events")
    save_table(music.stage_catalog(catalog), f"{database}.staging_songs")
    events = spark.table(f"{database}.staging_events")
    songs = spark.table(f"{database}.staging_songs")
    seconds = events.where(F.col("ts").isNotNull()).select(music.epoch_ms_to_second("ts").alias("start_time"))
    star = {
        "songplays": (music.songplays_all_pages_of_staged(events, songs), "start_time"),
        "songs": (songs.where(F.col("song_id").isNotNull())
                  .select("song_id", "title", "artist_id", "year", "duration").distinct(), "song_id"),
        "artists": (music.artists_of_staged(songs).distinct(), "artist_id"),
        "users": (music.users_distinct_of_events(events), None),
        "time": (music.time_of_seconds(seconds.distinct()), None),
    }
    for name, (rows, order) in star.items():
        table = f"{database}.{name}"
        create_table(spark, table, rows.schema, buckets if order else 0, "artist_id", [order] if order else [])
        append_by_position(rows, table)
    return spark.table(f"{database}.songplays")


def run_warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    location = work_path(spark, "warehouse_star")
    database = "starmart_dw_" + location.rsplit("/", 1)[-1][:12]
    return warehouse_star_load(spark, log, catalog, database, location)


def run_unique_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and null ids of the lake fact as written (unique: the first two agree, no nulls)."""
    from starmart.plans.star_jobs import run_songplays_partitioned
    fact = run_songplays_partitioned(spark, root)
    return fact.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("songplay_id").alias("distinct_ids"),
                    F.count_if(F.col("songplay_id").isNull()).alias("null_ids"))


def run_users_upsert_level(spark: SparkSession, root: str) -> DataFrame:
    """Users of plays before the cut-off, merged with the later plays: new users inserted, levels updated."""
    from starmart.plans.star_jobs import merge_users, stored_users_schema, users_with_level_time
    log = read_table(spark, root, "listen_log")
    cutoff_ms = int(CUTOFF.timestamp() * 1000)
    table = VersionedTable(spark, work_path(spark, "users"), stored_users_schema())
    table.replace(users_with_level_time(log.where(F.col("ts") < cutoff_ms)))
    later = log.where((F.col("ts") >= cutoff_ms) | F.col("ts").isNull())
    table.replace(merge_users(table.read(), users_with_level_time(later)))
    return table.read().select("user_id", "first_name", "last_name", "gender", "level")
