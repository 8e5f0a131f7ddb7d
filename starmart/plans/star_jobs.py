"""End-to-end star jobs that write tables: row-store load, lake build, scheduled refresh.

All outputs go under a folder the caller names (the ``run_*`` entry points take a
fresh folder under the shared checkpoint folder), and every returned DataFrame is
read back from what was written, never the in-memory plan.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.quality import (
    check_expectations,
    count_nulls,
    not_null,
    raise_on_failure,
    split_by_constraints,
)
from starmart.operators.loads import load_mode, pick_first_and_last, pick_per_key
from starmart.operators.runs import run_lock
from starmart.operators.tables import VersionedTable
from starmart.plans import music
from starmart.schemas import LAKE_TABLES, ROW_TABLES, TableSpec
from starmart.session import work_path
from starmart.sources.files import read_parquet_footers, replace_parquet, write_parquet, write_parquet_folders
from starmart.sources.tables import read_table

logger = logging.getLogger(__name__)

# Users keep the event time of the play their level came from, so a late batch
# holding an older level never overwrites a newer one.
USERS_STORED_DDL = ("user_id int, first_name string, last_name string, gender string, level string, "
                    "level_ts bigint, level_session bigint, level_item int")
LEVEL_ORDER = ["level_ts", "level_session", "level_item"]


# --------------------------------------------------------------------------- row-store star

def users_with_level_time(log: DataFrame) -> DataFrame:
    """dim_users_latest plus the (ts, session, item) of the play the level came from."""
    p = music.plays(log).where(F.col("userId").isNotNull())
    order = ["ts", "sessionId", "itemInSession"]
    users = pick_first_and_last(p, ["userId"], order, ["firstName", "lastName", "gender", "level"],
                                ["level", *order])
    return users.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", F.col("last_level").alias("level"),
        F.col("last_ts").alias("level_ts"), F.col("last_sessionId").alias("level_session"),
        F.col("last_itemInSession").alias("level_item"))


def merge_users(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """New users are inserted whole; known users take only a level with a later event time.

    Event times order with nulls last, matching how a batch picks its latest play;
    equal times keep the larger level, so replaying a batch changes nothing.
    """
    new = batch.join(stored.select("user_id"), "user_id", "left_anti")
    both = stored.select("user_id", "level", *LEVEL_ORDER).unionByName(batch.select("user_id", "level", *LEVEL_ORDER))
    latest = pick_per_key(both, ["user_id"], LEVEL_ORDER, ["level", *LEVEL_ORDER], last=True)
    kept = stored.drop("level", *LEVEL_ORDER).join(latest, "user_id", "inner")
    return kept.unionByName(new.select(*kept.columns))


def stored_users_schema() -> StructType:
    return StructType.fromDDL(USERS_STORED_DDL)


def row_star_load(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str) -> dict[str, DataFrame]:
    """Merge one batch of catalogue records and log lines into the row-store star at ``out``.

    Songs, artists and time rows are insert-ignore; users are upserted on level only;
    the fact is appended with ids continuing after the stored maximum; plays without
    time or user are written to ``quarantine`` with their reasons. Returns the five
    tables and the quarantine, read back.
    """
    tables = {name: VersionedTable(spark, f"{out}/{name}", spec.schema) for name, spec in ROW_TABLES.items()}
    tables["users"] = VersionedTable(spark, f"{out}/users", stored_users_schema())
    quarantine = VersionedTable(spark, f"{out}/quarantine")

    songs = tables["songs"].read()
    new_songs = music.dim_songs_first(catalog).join(songs.select("song_id"), "song_id", "left_anti")
    tables["songs"].append(new_songs)

    artists = tables["artists"].read()
    new_artists = music.dim_artists_first(catalog).join(artists.select("artist_id"), "artist_id", "left_anti")
    tables["artists"].append(new_artists)

    users = tables["users"].read()
    tables["users"].replace(merge_users(users, users_with_level_time(log)))

    times = tables["time"].read()
    new_times = music.dim_time_millis(log).join(times.select("start_time"), "start_time", "left_anti")
    tables["time"].append(new_times)

    _, rejected = music.log_constraint_split(log)
    quarantine.append(rejected.where(F.col("ts").isNull() | F.col("userId").isNull()))  # a missing session alone is no reason here

    # The stored songs and artists count, so plays of a later load also match earlier catalogue batches.
    stored_lookup = music.join_artist_names(tables["songs"].read(), tables["artists"].read())
    append_songplays(tables["songplays"], music.match_plays(log, stored_lookup))

    out_tables = {name: t.read() for name, t in tables.items()}
    out_tables["users"] = out_tables["users"].select(*[f.name for f in ROW_TABLES["users"].schema.fields])
    out_tables["quarantine"] = quarantine.read()
    return out_tables


def append_songplays(stored: VersionedTable, matched: DataFrame) -> DataFrame:
    """Append matched plays to a stored fact, numbering them after its maximum id.

    The stored rows are not rewritten: the batch becomes one more segment.
    """
    stored_max = stored.read().agg(F.max("songplay_id")).first()[0] or 0
    stored.append(music.number_songplays(matched, stored_max + 1))
    return stored.read()


def quarantine_plays(log: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the plays that meet the fact's constraints to ``accepted_plays``, the others with reasons to ``quarantine``.

    Both replace what ``out`` held. Returns them read back, and ``counts``: the rows of each table.
    """
    accepted, rejected = music.log_constraint_split(log)
    tables = {"accepted_plays": replace_parquet(accepted, f"{out}/accepted_plays"),
              "quarantine": replace_parquet(rejected, f"{out}/quarantine")}
    rows = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, t in tables.items()]
    return tables | {"counts": rows[0].unionByName(rows[1])}


# --------------------------------------------------------------------------- lake star

def write_lake_star(log: DataFrame, catalog: DataFrame, out: str,
                    songs_partition_by: tuple[str, ...] = LAKE_TABLES["songs"].partition_by) -> None:
    """Overwrite the five lake tables at ``out``.

    The catalogue is projected once and kept (memory, then disk) for its three uses.
    Songs are partitioned by (year, artist_id) by default, one folder per artist and
    year; pass ``songs_partition_by=("year",)`` where artists are too many for that.
    """
    cat = catalog.select("song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
                         "artist_location", "artist_name", "title", "duration", "year", "source_file")
    cat = cat.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet_folders(music.dim_songs_distinct(cat), f"{out}/songs", songs_partition_by)
        write_parquet(music.dim_artists_distinct(cat), f"{out}/artists")
        write_parquet(music.dim_users_distinct(log), f"{out}/users")
        time_rows = music.dim_time_millis(log, weekday="sunday1")
        write_parquet(time_rows, f"{out}/time", LAKE_TABLES["time"].partition_by)
        write_parquet(music.songplays_partitioned(log, cat), f"{out}/songplays",
                      LAKE_TABLES["songplays"].partition_by)
    finally:
        cat.unpersist()


def read_lake_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One written lake table with its spec's types; Spark lists all its folders first, which takes long for songs."""
    return spark.read.schema(LAKE_TABLES[name].schema).parquet(f"{out}/{name}")


def lake_star_build(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str,
                    songs_partition_by: tuple[str, ...] = LAKE_TABLES["songs"].partition_by) -> dict[str, DataFrame]:
    """Overwrite the five lake tables at ``out`` (see :func:`write_lake_star`) and return them read back with their specs."""
    write_lake_star(log, catalog, out, songs_partition_by)
    tables = {name: read_lake_table(spark, out, name) for name in LAKE_TABLES}
    if tuple(songs_partition_by) != LAKE_TABLES["songs"].partition_by:
        tables["songs"] = spark.read.parquet(f"{out}/songs")
    return tables


def _types(schema: StructType) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


def _validate_folders(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Row count, column count and schema check of a table in folders; every file's columns and every folder's value count."""
    def unfit(name: str, kind: str) -> Column:
        value = F.regexp_extract("file", f"(?:^|/){name}=([^/]*)/", 1)
        return ~value.isin("", "__HIVE_DEFAULT_PARTITION__") & value.try_cast(kind).isNull()

    unfits = reduce(Column.__or__, [unfit(c, spec.schema[c].dataType.simpleString()) for c in spec.partition_by])
    kinds = read_parquet_footers(spark, path).groupBy("columns").agg(
        F.sum("rows").alias("rows"), F.min("file").alias("file"), F.count_if(unfits).alias("unfit")).collect()  # one row per schema found
    # Spark reads one file of each schema, with the columns that its folders stand for.
    found = [_types(spark.read.option("basePath", path).parquet(f"{path}/{k['file']}").schema) for k in kinds]
    ok = bool(kinds) and all(t == _types(spec.schema) for t in found) and not any(k["unfit"] for k in kinds)
    return spark.createDataFrame([(sum(k["rows"] for k in kinds), max(map(len, found), default=0), ok)], "rows long, columns int, schema_ok boolean")


def output_validation_report(spark: SparkSession, out: str) -> DataFrame:
    """Row and column counts of each written lake table and whether its schema matches the spec."""
    parts = []
    for name, spec in LAKE_TABLES.items():
        path = f"{out}/{name}"
        if spec.partition_by:
            part = _validate_folders(spark, path, spec)
        else:
            written = spark.read.parquet(path)
            ok = _types(written.schema) == _types(spec.schema)
            part = written.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(written.columns)).alias("columns"), F.lit(ok).alias("schema_ok"))
        parts.append(part.select(F.lit(name).alias("table_name"), "rows", "columns", "schema_ok"))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------- scheduled refresh

def day_file(run_date: dt.date) -> str:
    """The log file of one logical date, relative to the log root."""
    return f"log_data/{run_date:%Y}/{run_date:%m}/{run_date:%Y-%m-%d}-events.json"


def stage_log_day_slice(spark: SparkSession, log: DataFrame, run_date: dt.date, staging: str) -> DataFrame:
    """Stage the log file of ``run_date`` into the ``run_date`` partition of ``staging``.

    Only that partition's folder is overwritten, also when the file has no rows any more, so rerunning a
    date leaves one copy and other dates stay as they are.
    """
    rows = log.where(F.col("source_file") == day_file(run_date))
    typed = music.stage_log(rows)
    folder = f"{staging}/run_date={run_date.isoformat()}"
    typed.write.mode("overwrite").parquet(folder)
    return spark.read.schema(typed.schema).parquet(folder).withColumn("run_date", F.lit(run_date).cast("date"))


def expectation_report(spark: SparkSession, fact: DataFrame, users: DataFrame, songs: DataFrame,
                       artists: DataFrame, time_rows: DataFrame) -> DataFrame:
    """The star's null-key expectations, all evaluated into one report."""
    return check_expectations(spark, [
        ("fact_null_id", count_nulls(fact, "songplay_id"), 0),
        ("users_null_id", count_nulls(users, "user_id"), 0),
        ("songs_null_id", count_nulls(songs, "song_id"), 0),
        ("artists_null_id", count_nulls(artists, "artist_id"), 0),
        ("time_null_start", count_nulls(time_rows, "start_time"), 0),
    ])


def hourly_star_refresh(spark: SparkSession, log: DataFrame, catalog: DataFrame, run_date: dt.date,
                        out: str, dimension_mode: str = "truncate") -> tuple[DataFrame, DataFrame]:
    """Scheduled run for ``run_date``: stage its slice, replace the fact, reload dimensions, check.

    Plays without time, user or session go to ``rejected_plays`` with their reasons, and ``rejected_counts``
    counts them. Returns the written fact and the check report; raises after writing the report
    when any check fails. A retried run rewrites the same tables. All dates write the same
    tables, so one run at a time holds the lock file under ``out``.
    """
    mode = load_mode(dimension_mode)
    with run_lock(spark, f"{out}/_running"):
        return _refresh(spark, log, catalog, run_date, out, mode)


def _refresh(spark: SparkSession, log: DataFrame, catalog: DataFrame, run_date: dt.date, out: str,
             mode: str) -> tuple[DataFrame, DataFrame]:
    staged = stage_log_day_slice(spark, log, run_date, f"{out}/staging_events")
    catalog_typed = music.stage_catalog(catalog)
    catalog_typed.write.mode("overwrite").parquet(f"{out}/staging_songs")
    catalog_typed = spark.read.parquet(f"{out}/staging_songs")

    events = staged.drop("run_date")
    # The fact's key is made of session and time, so plays without a session can't enter it either.
    accepted, rejected = split_by_constraints(events.where(F.col("page") == music.PLAY_PAGE),
                                              [not_null("ts"), not_null("userId"), not_null("sessionId")])
    rejected = replace_parquet(rejected, f"{out}/rejected_plays")
    counts = replace_parquet(rejected.groupBy("reasons").agg(F.count(F.lit(1)).alias("plays")), f"{out}/rejected_counts")
    for row in counts.collect():  # one row per combination of reasons
        logger.warning("refresh of %s: %d plays rejected for %s", run_date, row["plays"], row["reasons"])
    fact = music.hashed_fact(accepted, catalog_typed)
    fact.write.mode("overwrite").parquet(f"{out}/songplays")
    fact = spark.read.schema(fact.schema).parquet(f"{out}/songplays")

    dims = {
        "users": music.users_distinct_of_events(staged),
        "songs": catalog_typed.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration").distinct(),
        "artists": catalog_typed.where(F.col("artist_id").isNotNull()).select(
            "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")).distinct(),
        "time": music.time_of_fact_seconds(fact),
    }
    for name, df in dims.items():
        df.write.mode(mode).parquet(f"{out}/{name}")
    written = {name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in dims.items()}
    report = expectation_report(spark, fact, written["users"], written["songs"], written["artists"],
                                written["time"])
    report.write.mode("overwrite").parquet(f"{out}/quality_report")
    report = spark.read.parquet(f"{out}/quality_report")
    raise_on_failure(report, f"refresh of {run_date}")
    return fact, report


# --------------------------------------------------------------------------- job entry points

DEFAULT_RUN_DATE = dt.date(2025, 11, 15)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")


def run_stage_log_typed(spark: SparkSession, root: str) -> DataFrame:
    """The staging table of log lines, replaced and read back."""
    return replace_parquet(music.stage_log(read_table(spark, root, "listen_log")), work_path(spark, "staging_events"))


def run_stage_catalog_typed(spark: SparkSession, root: str) -> DataFrame:
    """The staging table of catalogue records, replaced and read back."""
    return replace_parquet(music.stage_catalog(read_table(spark, root, "song_catalog")), work_path(spark, "staging_songs"))


def run_log_constraint_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine as written: rejected plays with their reasons."""
    tables = quarantine_plays(read_table(spark, root, "listen_log"), work_path(spark, "constraints"))
    for row in tables["counts"].collect():  # one row per table
        logger.info("%s: %d plays", row["table_name"], row["rows"])
    return tables["quarantine"]


def run_row_star_load(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = _inputs(spark, root)
    return row_star_load(spark, log, catalog, work_path(spark, "row_star"))["songplays"]


def run_lake_star_build(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = _inputs(spark, root)
    out = work_path(spark, "lake_star")
    write_lake_star(log, catalog, out)
    return read_lake_table(spark, out, "songplays")


def run_songplays_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The lake fact written partitioned by year and month, read back: ids are assigned once."""
    log, catalog = _inputs(spark, root)
    out = work_path(spark, "songplays_partitioned")
    write_parquet(music.songplays_partitioned(log, catalog), out, LAKE_TABLES["songplays"].partition_by)
    return spark.read.schema(LAKE_TABLES["songplays"].schema).parquet(out)


def run_output_validation_report(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = _inputs(spark, root)
    out = work_path(spark, "lake_star")
    write_lake_star(log, catalog, out)
    return output_validation_report(spark, out)


def run_stage_log_day_slice(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    log = read_table(spark, root, "listen_log")
    return stage_log_day_slice(spark, log, run_date, work_path(spark, "staging_events"))


def run_hourly_star_refresh(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    log, catalog = _inputs(spark, root)
    return hourly_star_refresh(spark, log, catalog, run_date, work_path(spark, "hourly_star"))[0]


def run_expectation_checks(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """The star's expectations over the whole input, every check reported.

    The report is written first; with ``enforce`` a failed check then raises, as a
    scheduled load does. Without it the report is returned for inspection.
    """
    log, catalog = _inputs(spark, root)
    report = expectation_report(spark, music.songplays_hashed(log, catalog), music.dim_users_latest(log),
                                music.dim_songs_first(catalog), music.dim_artists_first(catalog),
                                music.dim_time_seconds(log))
    out = work_path(spark, "expectations")
    report.write.parquet(out)
    report = spark.read.parquet(out)
    if enforce:
        raise_on_failure(report, "star expectations")
    return report
