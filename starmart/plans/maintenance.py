"""Jobs that keep logs and stored music stars right: appends, later matches, erasure, missing sessions, and checks.

Stored tables are never changed in place. A job writes its result to a new folder, or appends files to a catalogue table, so
readers keep a whole table while it runs and a failed run leaves the old one.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import epoch_ms_to_second, epoch_ms_to_timestamp, int_of_decimal_text
from starmart.operators.joins import spread_frequent_keys
from starmart.operators.keys import dense_sequence, sort_key
from starmart.operators.layout import append_by_position, create_database, create_table, save_table
from starmart.plans import music
from starmart.plans.load_jobs import warehouse_star_load
from starmart.plans.star_jobs import row_star_load
from starmart.session import work_path
from starmart.sources.files import replace_parquet
from starmart.sources.tables import read_table

logger = logging.getLogger(__name__)

HOUR_MS = 3_600_000


# --------------------------------------------------------------------------- references

def check_reference(fact: DataFrame, dimension: DataFrame, name: str, key: Column, dimension_key: str) -> DataFrame:
    """One row on whether each fact ``key`` is in exactly one row of ``dimension``.

    Both sides are counted per key before they meet, so no fact row is multiplied and a hot key is one row.
    """
    used = fact.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    held = dimension.groupBy(F.col(dimension_key).alias("key")).agg(F.count(F.lit(1)).alias("holders"))
    found = used.join(held, "key", "left").withColumn("holders", F.when(F.col("key").isNull(), 1).otherwise(F.coalesce("holders", F.lit(0))))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    report = found.agg(total(F.lit(True)).alias("rows"), total(F.col("key").isNull()).alias("nulls"),
                       total(F.col("holders") == 0).alias("orphans"), total(F.col("holders") > 1).alias("repeated"))
    return report.select(F.lit(name).alias("reference"), "*", ((F.col("orphans") == 0) & (F.col("repeated") == 0)).alias("passed"))


def star_reference_check(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time_rows: DataFrame) -> DataFrame:
    """One row for each reference of the warehouse fact, whatever its outcome."""
    return (check_reference(fact, users, "users", F.col("user_id"), "user_id")
            .unionByName(check_reference(fact, songs, "songs", F.col("song_id"), "song_id"))
            .unionByName(check_reference(fact, artists, "artists", F.col("artist_id"), "artist_id"))
            .unionByName(check_reference(fact, time_rows, "time", epoch_ms_to_second("start_time"), "start_time")))


# --------------------------------------------------------------------------- matches

def catalog_match_suggestions(log: DataFrame, catalog: DataFrame, tolerance: int = 1) -> DataFrame:
    """For songs played without a catalogue match, the entry that differs only in case, outer spaces or ``tolerance`` seconds.

    Entries are looked up by name and whole second, each in all the seconds that can be near enough.
    """
    lookup = music.song_artist_lookup(catalog).checkpoint(eager=True)
    loose = lambda c: F.lower(F.trim(F.col(c)))
    missed = (music.match_plays(log, lookup).where("song_id is null and artist is not null and song is not null and length is not null")
              .groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
              .withColumn("second", F.floor("length").cast("long")))
    second = F.floor("duration").cast("long")
    entries = lookup.where("duration is not null").select(
        loose("title").alias("loose_title"), loose("name").alias("loose_name"), "duration", F.struct("song_id", "artist_id").alias("entry"),
        F.explode(F.sequence(second - tolerance, second + tolerance)).alias("second"))
    gap = F.abs(F.col("length") - F.col("duration")).cast("decimal(18,5)")
    near = missed.withColumn("loose_title", loose("song")).withColumn("loose_name", loose("artist")).join(entries, ["loose_title", "loose_name", "second"])
    best = near.where(gap <= tolerance).groupBy("artist", "song", "length").agg(F.min(F.struct(gap.alias("gap"), "entry")).alias("best"), F.first("plays").alias("plays"))
    return best.select("artist", "song", "length", "best.entry.song_id", "best.entry.artist_id", F.col("best.gap").alias("duration_gap"), "plays")


HEARD = ["song", "artist", "length"]


def add_new_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``stored`` and the rows of ``batch`` whose key it doesn't hold yet."""
    return stored.unionByName(batch.join(stored.select(key), key, "left_anti"))


def rematch_plays(unmatched: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Match stored plays without a song (fact columns and what was heard) again, against all stored songs and artists."""
    best = music.best_matches(music.join_artist_names(songs, artists)).checkpoint(eager=True)
    found = best.select(F.col("title").alias("song"), F.col("name").alias("artist"), F.col("duration").alias("length"), "song_id", "artist_id")
    plays, found = spread_frequent_keys(unmatched.drop("song_id", "artist_id"), found, HEARD[:2], HEARD[:2], ["songplay_id"])
    return plays.join(found, [*HEARD, "slot"], "left").select(*music.FACT_COLUMNS, *HEARD)


def late_catalog_rematch(spark: SparkSession, log: DataFrame, first: DataFrame, later: DataFrame, out: str) -> dict[str, DataFrame]:
    """Load plays against the ``first`` catalogue records, then let the ``later`` ones arrive.

    Plays are stored in two tables: those with a song, which no later step reads or writes, and the others with what was
    heard. Returns the stored songs and artists, ``songplays``, and ``unmatched`` plays, which ``rematch_plays`` takes again.
    """
    def matched_apart(plays: DataFrame, step: str) -> tuple[DataFrame, DataFrame]:
        stored = replace_parquet(plays, f"{out}/{step}")
        return stored.where("song_id is not null"), stored.where("song_id is null")

    songs, artists = replace_parquet(music.dim_songs_first(first), f"{out}/songs_1"), replace_parquet(music.dim_artists_first(first), f"{out}/artists_1")
    plays = dense_sequence(music.match_plays(log, music.join_artist_names(songs, artists)), sort_key(music.LOOKUP_ORDER), "songplay_id")
    renamed = {"ts": "start_time", "userId": "user_id", "sessionId": "session_id", "userAgent": "user_agent"}
    matched, unmatched = matched_apart(plays.withColumnsRenamed(renamed).select(*music.FACT_COLUMNS, *HEARD), "plays_1")

    songs = replace_parquet(add_new_keys(songs, music.dim_songs_first(later), "song_id"), f"{out}/songs_2")
    artists = replace_parquet(add_new_keys(artists, music.dim_artists_first(later), "artist_id"), f"{out}/artists_2")
    newly, unmatched = matched_apart(rematch_plays(unmatched, songs, artists), "plays_2")
    logger.info("plays matched by later catalogue records: %d", newly.count())
    fact = matched.unionByName(newly).unionByName(unmatched).select(*music.FACT_COLUMNS)
    return {"songs": songs, "artists": artists, "songplays": fact, "newly_matched": newly, "unmatched": unmatched}


# --------------------------------------------------------------------------- appended batches

def append_counted(rows: DataFrame, table: str) -> int:
    """Append ``rows`` to ``table`` by position and return how many they are. Counting a stored table reads only file footers."""
    before = rows.sparkSession.table(table).count()
    append_by_position(rows, table)
    return rows.sparkSession.table(table).count() - before


def append_star_batch(spark: SparkSession, log: DataFrame, catalog: DataFrame, database: str) -> dict[str, int]:
    """Load one batch of log lines into the warehouse star in ``database``; returns the rows added per table.

    Staging is replaced. The fact is appended and its numbering goes on; dimensions gain the rows they don't hold yet.
    """
    save_table(music.stage_log(log), f"{database}.staging_events")
    save_table(music.stage_catalog(catalog), f"{database}.staging_songs")
    events, records = spark.table(f"{database}.staging_events"), spark.table(f"{database}.staging_songs")
    seconds = events.where(F.col("ts").isNotNull()).select(epoch_ms_to_second("ts").alias("start_time"))
    fact = music.songplays_all_pages_of_staged(events, records)
    dimensions = {"users": music.users_distinct_of_events(events),
                  "songs": records.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year", "duration"),
                  "artists": music.artists_of_staged(records), "time": music.time_of_seconds(seconds.distinct())}
    for name, rows in {"songplays": fact, **dimensions}.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            create_table(spark, f"{database}.{name}", rows.schema)
    last = spark.table(f"{database}.songplays").agg(F.max("songplay_id")).first()[0]
    added = {"songplays": append_counted(fact.withColumn("songplay_id", F.col("songplay_id") + (0 if last is None else last + 1)), f"{database}.songplays")}
    for name, rows in dimensions.items():
        added[name] = append_counted(rows.subtract(spark.table(f"{database}.{name}")), f"{database}.{name}")
    return added


def warehouse_monthly_append(spark: SparkSession, log: DataFrame, catalog: DataFrame, database: str, location: str) -> DataFrame:
    """Load the log folder by folder, in order, each as a batch of its own; returns the fact."""
    create_database(spark, database, location)
    folder = F.coalesce(F.regexp_extract("source_file", "^(.*)/[^/]*$", 1), F.lit(""))
    for row in log.select(folder.alias("folder")).distinct().orderBy("folder").collect():  # one row per month
        added = append_star_batch(spark, log.where(folder == row.folder), catalog, database)
        logger.info("batch %r added %s", row.folder, added)
    return spark.table(f"{database}.songplays")


# --------------------------------------------------------------------------- erasure

def cancelled_listeners(log: DataFrame) -> DataFrame:
    """Ids of users with a log line that says their account was cancelled."""
    user = int_of_decimal_text("userId", "int").alias("user_id")
    return log.where(F.col("auth") == "Cancelled").select(user).where("user_id is not null").distinct()


def erase_listeners(tables: dict[str, DataFrame], erased: DataFrame, out: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """``tables`` with every table that names users written anew without the ``erased`` ids, and the rows removed from each.

    The new tables' files hold no erased row. The files of the old ones are the caller's to delete.
    """
    kept, removed = dict(tables), {}
    for name, rows in tables.items():
        if key := next((c for c in ("user_id", "userId") if c in rows.columns), None):
            gone = erased.select(F.col("user_id").alias(key))
            kept[name] = replace_parquet(rows.join(gone, key, "left_anti").select(rows.columns), f"{out}/{name}")
            removed[name] = rows.count() - kept[name].count()
            logger.info("erased %d rows of %s", removed[name], name)
    return kept, removed


# --------------------------------------------------------------------------- job entry points

def star_build_comparison(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays, matched songplays, listeners and songs per UTC day in each of the four builds of the fact."""
    events, records = music.stage_log(log), music.stage_catalog(catalog)
    started = epoch_ms_to_timestamp("start_time")
    builds = {
        "row": (music.songplays_rows(log, catalog), started),
        "warehouse": (music.all_pages_matched(events, records).distinct(), started),
        "lake": (music.songplays_partitioned_rows(log, catalog), started),
        "hourly": (music.hashed_fact(events, records), F.col("start_time")),
    }
    days = [fact.groupBy(F.lit(name).alias("build"), time.cast("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("songplays"), F.count("artist_id").alias("matched"), F.count_distinct("user_id").alias("listeners"),
                 F.count_distinct("song_id").alias("songs")) for name, (fact, time) in builds.items()]
    return reduce(DataFrame.unionByName, days)


def sessions_of_neighbours(log: DataFrame) -> DataFrame:
    """(user_id, ts, session_id) of lines without a session whose neighbours in time, on both sides, all carry the same one.

    Neighbours are looked up within each user's hours first, and only one row per hour is ordered per user, so a user with a large
    share of the log spreads over many tasks. ``log`` needs the columns user_id, ts and sessionId.
    """
    lines = log.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    times = (lines.groupBy("user_id", F.floor(F.col("ts") / HOUR_MS).alias("hour"), "ts")
             .agg(F.min("sessionId").alias("low"), F.max("sessionId").alias("high"), F.count_if(F.col("sessionId").isNull()).alias("open")))
    known = F.when(F.col("low").isNotNull(), F.struct("low", "high"))
    by_time = Window.partitionBy("user_id", "hour").orderBy("ts")
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    start, now, end = Window.unboundedPreceding, Window.currentRow, Window.unboundedFollowing
    near = times.select("user_id", "hour", "ts", "open", F.last(known, True).over(by_time.rowsBetween(start, now)).alias("before"),
                        F.first(known, True).over(by_time.rowsBetween(now, end)).alias("after"))
    known_at = F.when(F.col("low").isNotNull(), F.col("ts"))
    hours = times.groupBy("user_id", "hour").agg(F.min_by(known, known_at).alias("first"), F.max_by(known, known_at).alias("last"))
    far = hours.select("user_id", "hour", F.last("last", True).over(by_hour.rowsBetween(start, -1)).alias("earlier"),
                       F.first("first", True).over(by_hour.rowsBetween(1, end)).alias("later"))
    found = near.where("open > 0").join(far, ["user_id", "hour"]).select("user_id", "ts", F.coalesce("before", "earlier").alias("before"),
                                                                         F.coalesce("after", "later").alias("after"))
    return found.where("before = after and before.low = before.high").select("user_id", "ts", F.col("before.low").alias("session_id"))


def missing_sessions_restored(log: DataFrame, out: str) -> DataFrame:
    """Write the whole log with missing sessions restored where neighbouring lines agree on one; returns the lines that lacked one.

    Lines with a session are never changed, and lines without a user or time can't be placed. ``restored`` in the written log is null for
    both, else whether a session was found.
    """
    typed = log.withColumn("user_id", int_of_decimal_text("userId"))
    open_line = F.col("sessionId").isNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    found = typed.where(open_line).drop("sessionId").join(sessions_of_neighbours(typed), ["user_id", "ts"], "left").withColumnRenamed("session_id", "sessionId")
    others = typed.where(~open_line).withColumn("restored", F.lit(None).cast("boolean"))
    whole = replace_parquet(others.unionByName(found.withColumn("restored", F.col("sessionId").isNotNull())), f"{out}/log")
    lines = whole.where("restored is not null")
    counts = replace_parquet(lines.groupBy("restored").agg(F.count(F.lit(1)).alias("lines")), f"{out}/counts")
    for row in counts.collect():  # two rows at most
        logger.info("%d lines without a session: %s", row["lines"], "restored" if row["restored"] else "left open")
    return lines.select("user_id", "ts", "itemInSession", "page", "source_file", F.col("sessionId").alias("session_id"))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")


def _database(location: str) -> str:
    return "starmart_dw_" + location.rsplit("/", 1)[-1][:12]


def run_star_reference_check(spark: SparkSession, root: str) -> DataFrame:
    location = work_path(spark, "warehouse_star")
    warehouse_star_load(spark, *_inputs(spark, root), _database(location), location)
    return star_reference_check(*(spark.table(f"{_database(location)}.{t}") for t in ("songplays", "users", "songs", "artists", "time")))


def run_catalog_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return catalog_match_suggestions(*_inputs(spark, root))


def run_late_catalog_rematch(spark: SparkSession, root: str) -> DataFrame:
    """Records of unknown year (0) are in the catalogue from the start; all others arrive later."""
    log, catalog = _inputs(spark, root)
    return late_catalog_rematch(spark, log, catalog.where("year <=> 0"), catalog.where("not (year <=> 0)"), work_path(spark, "rematch"))["songplays"]


def run_warehouse_monthly_append(spark: SparkSession, root: str) -> DataFrame:
    location = work_path(spark, "warehouse_append")
    return warehouse_monthly_append(spark, *_inputs(spark, root), _database(location), location)


def run_listener_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The row-store fact without listeners who cancelled their account."""
    log, catalog = _inputs(spark, root)
    tables = row_star_load(spark, log, catalog, work_path(spark, "row_star"))
    return erase_listeners(tables, cancelled_listeners(log), work_path(spark, "erased"))[0]["songplays"]


def run_star_build_comparison(spark: SparkSession, root: str) -> DataFrame:
    return star_build_comparison(*_inputs(spark, root))


def run_missing_sessions_restored(spark: SparkSession, root: str) -> DataFrame:
    return missing_sessions_restored(read_table(spark, root, "listen_log"), work_path(spark, "restored_sessions"))
