"""Music service star schema: staging, dimensions and the four fact variants.

Inputs are the raw activity log (one row per JSON line, with ``source_file``) and the
raw song catalogue (one row per JSON record). Every builder is a pure function of
DataFrames; the job functions at the end read the input tables from a folder.

Scale notes:

* Dimension reductions are ``groupBy`` aggregates over structs, combined map-side.
* Fact lookups join on (title, artist, duration); one song can hold a tenth of all
  plays, so the plays of frequent songs are spread over several tasks
  (:func:`starmart.operators.joins.spread_frequent_keys`). Adaptive execution still
  broadcasts a small lookup side after measuring it.
* Dense fact ids come from :func:`starmart.operators.keys.dense_sequence`, never from
  a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import (
    calendar_parts,
    decimal_of,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    int_of_decimal_text,
    whole_seconds,
)
from starmart.operators.joins import spread_frequent_keys
from starmart.operators.keys import dense_sequence, md5_key, sort_key, unique_key
from starmart.operators.loads import pick_first_and_last, pick_per_key
from starmart.operators.quality import split_by_constraints
from starmart.sources.files import scan_json_tree
from starmart.sources.tables import read_table

PLAY_PAGE = "NextSong"

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]

LOG_TYPES = {
    "artist": "string", "auth": "string", "firstName": "string", "gender": "string",
    "itemInSession": "int", "lastName": "string", "length": "decimal(18,5)", "level": "string",
    "location": "string", "method": "string", "page": "string", "registration": "decimal(18,0)",
    "sessionId": "bigint", "song": "string", "status": "smallint", "ts": "bigint",
    "userAgent": "string", "userId": "int",
}

CATALOG_TYPES = {
    "song_id": "string", "num_songs": "int", "artist_id": "string",
    "artist_latitude": "decimal(18,5)", "artist_longitude": "decimal(18,5)",
    "artist_location": "string", "artist_name": "string", "title": "string",
    "duration": "decimal(18,5)", "year": "int",
}


# --------------------------------------------------------------------------- staging

def _typed_log_columns() -> list:
    cols = []
    for name, type_name in LOG_TYPES.items():
        c = F.col(name)
        if name == "userId":
            c = int_of_decimal_text(c, "int")
        elif type_name.startswith("decimal"):
            c = decimal_of(c, 18, int(type_name.split(",")[1].rstrip(")")))
        elif type_name != "string":
            c = c.try_cast(type_name)
        cols.append(c.alias(name))
    return cols


def stage_log(log: DataFrame, keep_file: bool = False) -> DataFrame:
    """Type every log line by name; misfits become null, text is copied unchanged."""
    return log.select(*_typed_log_columns(), *(["source_file"] if keep_file else []))


def stage_catalog(catalog: DataFrame, keep_file: bool = False) -> DataFrame:
    """Type every catalogue record; doubles become decimal(18,5), whole numbers int."""
    cols = []
    for name, type_name in CATALOG_TYPES.items():
        c = F.col(name)
        if type_name.startswith("decimal"):
            c = decimal_of(c, 18, 5)
        elif type_name != "string":
            c = c.try_cast(type_name)
        cols.append(c.alias(name))
    if keep_file:
        cols.append(F.col("source_file"))
    return catalog.select(*cols)


def plays(log: DataFrame) -> DataFrame:
    """Typed log lines of played songs (page exactly ``NextSong``)."""
    return stage_log(log).where(F.col("page") == PLAY_PAGE)


# --------------------------------------------------------------------------- dimensions

def dim_songs_first(catalog: DataFrame) -> DataFrame:
    """One row per song id from its first record by (source_file, year, title, artist_id, duration)."""
    typed = stage_catalog(catalog, keep_file=True).where(F.col("song_id").isNotNull())
    order = ["source_file", "year", "title", "artist_id", "duration"]
    firsts = pick_per_key(typed, ["song_id"], order, ["title", "artist_id", "year", "duration"])
    return firsts.select("song_id", "title", "artist_id", "year", "duration")


def dim_songs_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows of the typed catalogue."""
    typed = stage_catalog(catalog).where(F.col("song_id").isNotNull())
    return typed.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists_first(catalog: DataFrame) -> DataFrame:
    """One row per artist id from the artist's first song record."""
    typed = stage_catalog(catalog, keep_file=True).where(F.col("artist_id").isNotNull())
    order = ["source_file", "song_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    firsts = pick_per_key(typed, ["artist_id"], order,
                          ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return _artist_columns(firsts)


def dim_artists_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute rows of the typed catalogue."""
    typed = stage_catalog(catalog).where(F.col("artist_id").isNotNull())
    return _artist_columns(typed).distinct()


def _artist_columns(df: DataFrame) -> DataFrame:
    return df.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                     F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def dim_users_latest(log: DataFrame) -> DataFrame:
    """One row per user: profile of the first play, level of the last play.

    Plays are ordered by (ts, sessionId, itemInSession) with nulls last.
    """
    p = plays(log).where(F.col("userId").isNotNull())
    order = ["ts", "sessionId", "itemInSession"]
    users = pick_first_and_last(p, ["userId"], order, ["firstName", "lastName", "gender", "level"], ["level"])
    return users.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", F.col("last_level").alias("level"))


def dim_users_distinct(log: DataFrame) -> DataFrame:
    """Distinct user states of plays; a level change gives a second row."""
    p = plays(log).where(F.col("userId").isNotNull())
    return p.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level").distinct()


def dim_time_millis(log: DataFrame, weekday: str = "monday0") -> DataFrame:
    """One calendar row per distinct play timestamp in epoch milliseconds."""
    ts = plays(log).where(F.col("ts").isNotNull()).select(F.col("ts").alias("start_time")).distinct()
    return time_of_millis(ts, weekday)


def time_of_millis(ts: DataFrame, weekday: str = "monday0") -> DataFrame:
    """Calendar parts of distinct epoch-millisecond ``start_time`` values."""
    parts = calendar_parts(epoch_ms_to_timestamp("start_time"), weekday)
    return ts.select("start_time", *[v.alias(k) for k, v in parts.items()])


def dim_time_seconds(log: DataFrame) -> DataFrame:
    """One calendar row per distinct second at which a play started."""
    secs = (plays(log).where(F.col("ts").isNotNull())
            .select(epoch_ms_to_second("ts").alias("start_time")).distinct())
    return time_of_seconds(secs)


def time_of_seconds(secs: DataFrame) -> DataFrame:
    """Calendar parts (weekday Sunday = 0) of distinct ``start_time`` timestamps."""
    parts = calendar_parts("start_time", "sunday0")
    return secs.select("start_time", *[v.alias(k) for k, v in parts.items()])


# --------------------------------------------------------------------------- lookups

def song_artist_lookup(catalog: DataFrame) -> DataFrame:
    """Songs joined to artists: (song_id, artist_id, title, name, duration) of the first-record dims.

    The artist names are checkpointed, so an artist with a large share of all songs
    can have its join partition split like any skewed shuffle partition.
    """
    return join_artist_names(dim_songs_first(catalog), dim_artists_first(catalog))


def join_artist_names(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The lookup of :func:`song_artist_lookup` from the two dimensions themselves."""
    names = artists.select("artist_id", "name").checkpoint(eager=True)
    return songs.join(names, "artist_id").select("song_id", "artist_id", "title", "name", "duration")


def best_match_lookup(catalog: DataFrame) -> DataFrame:
    """One row per (title, name, duration): the smallest matching song id and its artist."""
    return best_matches(song_artist_lookup(catalog))


def best_matches(lookup: DataFrame) -> DataFrame:
    best = lookup.groupBy("title", "name", "duration").agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
    return best.select("title", "name", "duration", "m.song_id", "m.artist_id")


def song_select_match(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct (song, artist, length) played, every exactly matching song id."""
    heard = (plays(log).select("song", "artist", "length")
             .where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
             .distinct())
    lookup = song_artist_lookup(catalog)
    cond = ((heard.song == lookup.title) & (heard.artist == lookup.name) & (heard.length == lookup.duration))
    return heard.join(lookup, cond, "inner").select("song", "artist", "length", "song_id", "artist_id")


# --------------------------------------------------------------------------- facts

PLAY = ["ts", "sessionId", "itemInSession"]
LOOKUP_ORDER = ["ts", "sessionId", "itemInSession", "userId", "song", "artist", "length", "level"]


def accepted_plays(log: DataFrame) -> DataFrame:
    """Plays that can enter a fact: ts and user present."""
    return plays(log).where(F.col("ts").isNotNull() & F.col("userId").isNotNull())


def songplays_matched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted plays with the single best catalogue match, not yet numbered."""
    return match_plays(log, song_artist_lookup(catalog))


def match_plays(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Accepted plays with the best match in ``lookup`` (songs joined to artist names).

    The lookup (catalogue-sized, far smaller than the plays) is checkpointed first, so
    the join reads both sides straight from their own shuffles and adaptive execution can
    broadcast a small lookup after measuring it. The plays of a song that holds a large
    share of them are spread over several tasks.
    """
    best = best_matches(lookup).checkpoint(eager=True)
    p, best = spread_frequent_keys(accepted_plays(log), best, ["song", "artist"], ["title", "name"], PLAY)
    cond = (p.song == best.title) & (p.artist == best.name) & (p.length == best.duration) & (p.slot == best.slot)
    return p.join(best, cond, "left").select(*LOOKUP_ORDER, "location", "userAgent", "song_id", "artist_id")


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select("songplay_id", F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
                     "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
                     F.col("userAgent").alias("user_agent"))


def songplays_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The row-store fact's rows without ids, for reports that never read the ids."""
    fact = songplays_matched(log, catalog).withColumn("songplay_id", F.lit(None).cast("long"))
    return _fact_columns(fact).drop("songplay_id")


def number_songplays(matched: DataFrame, start: int = 1) -> DataFrame:
    """Number matched plays densely from ``start`` in the fact's play order."""
    return _fact_columns(dense_sequence(matched, sort_key(LOOKUP_ORDER), "songplay_id", start))


def songplays_lookup(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row-store fact: one row per accepted play, best match or nulls, ids 1..N."""
    return number_songplays(songplays_matched(log, catalog), 1)


ALL_PAGES_ORDER = ["start_time", "session_id", "user_id", "song_id", "artist_id", "level", "location", "user_agent"]


def songplays_all_pages(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Warehouse fact: distinct events of any page with user and time, whole-second match, ids 0..N-1."""
    return songplays_all_pages_of_staged(stage_log(log), stage_catalog(catalog))


def all_pages_matched(events: DataFrame, cat: DataFrame) -> DataFrame:
    """Staged events with user and time, matched to staged catalogue records in whole seconds; repeats stay."""
    events, cat = spread_frequent_keys(events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull()),
                                       cat.select("title", "artist_name", "duration", "song_id", "artist_id"),
                                       ["song", "artist"], ["title", "artist_name"], PLAY)
    cond = ((events.song == cat.title) & (events.artist == cat.artist_name)
            & (whole_seconds(events.length) == whole_seconds(cat.duration)) & (events.slot == cat.slot))
    joined = events.join(cat, cond, "left")
    return joined.select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id",
                         "artist_id", F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"))


def songplays_all_pages_of_staged(events: DataFrame, cat: DataFrame) -> DataFrame:
    """:func:`songplays_all_pages` over staged events and staged catalogue records."""
    rows = all_pages_matched(events, cat)
    order = sort_key(ALL_PAGES_ORDER, nulls_last=False)
    # Equal rows share a range partition, so the distinct and the numbering reuse one shuffle.
    distinct = rows.repartitionByRange(*order).distinct()
    numbered = dense_sequence(distinct, order, "songplay_id", 0, ranged=True)
    return numbered.select(*FACT_COLUMNS)


def artists_of_staged(cat: DataFrame) -> DataFrame:
    """Artist attribute rows of staged catalogue records with an artist id."""
    return _artist_columns(cat.where(F.col("artist_id").isNotNull()))


def songplays_partitioned_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake fact rows before ids: plays left-joined to every raw catalogue record on exact doubles."""
    p = log.where(F.col("page") == PLAY_PAGE).select(
        "ts", int_of_decimal_text("userId").alias("userId"), "level", "song", "artist", "length",
        "sessionId", "itemInSession", "location", "userAgent")
    p = p.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
    p, cat = spread_frequent_keys(p, catalog.select("title", "artist_name", "duration", "song_id", "artist_id"),
                                  ["song", "artist"], ["title", "artist_name"], PLAY)
    cond = (p.song == cat.title) & (p.artist == cat.artist_name) & (p.length == cat.duration) & (p.slot == cat.slot)
    joined = p.join(cat, cond, "left")
    t = epoch_ms_to_timestamp("ts")
    return joined.select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id",
                         "artist_id", F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"), F.year(t).alias("year"), F.month(t).alias("month"))


def songplays_partitioned(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake fact with unique ids (gaps allowed); store it before reading the ids twice."""
    rows = unique_key(songplays_partitioned_rows(log, catalog), "songplay_id")
    return rows.select(*FACT_COLUMNS, "year", "month")


def songplays_hashed(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly fact: second-resolution start time, whole-second match, MD5 key of session and time."""
    return hashed_fact(stage_log(log), stage_catalog(catalog))


def hashed_fact(events: DataFrame, catalog_typed: DataFrame) -> DataFrame:
    """:func:`songplays_hashed` over already staged events and catalogue records."""
    p = (events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("userId").isNotNull())
         .withColumn("start_time", epoch_ms_to_second("ts")))
    p, cat = spread_frequent_keys(p, catalog_typed.select("title", "artist_name", "duration", "song_id", "artist_id"),
                                  ["song", "artist"], ["title", "artist_name"], PLAY)
    cond = ((p.song == cat.title) & (p.artist == cat.artist_name)
            & (whole_seconds(p.length) == whole_seconds(cat.duration)) & (p.slot == cat.slot))
    joined = p.join(cat, cond, "left")
    return joined.select(md5_key(F.col("sessionId"), F.col("start_time")).alias("songplay_id"), "start_time",
                         F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
                         F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def users_distinct_of_events(events: DataFrame) -> DataFrame:
    """:func:`dim_users_distinct` over already staged events."""
    p = events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull())
    return p.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level").distinct()


def time_of_fact_seconds(fact: DataFrame) -> DataFrame:
    """Time rows for the distinct non-null start times of a second-resolution fact."""
    return time_of_seconds(fact.where(F.col("start_time").isNotNull()).select("start_time").distinct())


# --------------------------------------------------------------------------- checks on the catalogue and log

def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """(title, artist_name, duration) groups held by several song ids."""
    rows = catalog.where(F.col("song_id").isNotNull())
    groups = rows.groupBy("title", "artist_name", "duration").agg(
        F.count_distinct("song_id").alias("song_ids"), F.count(F.lit(1)).alias("records"))
    return groups.where(F.col("song_ids") > 1)


def duplicate_event_report(log: DataFrame) -> DataFrame:
    """Per daily file: rows, distinct rows (nulls equal) and repeated lines."""
    # A digest of the whole row stands for it, so only files and digests are shuffled.
    row = F.unhex(F.sha2(F.to_json(F.struct(*log.columns), {"ignoreNullFields": "false"}), 256))
    per_row = log.groupBy("source_file", row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    report = per_row.groupBy("source_file").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return report.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def log_constraint_split(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split plays into accepted rows and rejected rows with their reasons.

    Reasons, in order: ``null_ts``, ``null_user`` (after typing, so ``''`` counts),
    ``null_session``; ``reasons`` joins every reason that applies with ``,``.
    """
    raw = log.where(F.col("page") == PLAY_PAGE)
    base = raw.select(*_typed_log_columns(), F.col("userId").alias("user_text"))
    rules = [("null_ts", F.col("ts").isNull()), ("null_user", F.col("userId").isNull()),
             ("null_session", F.col("sessionId").isNull())]
    accepted, rejected = split_by_constraints(base, rules)
    return (accepted.drop("user_text"),
            rejected.select("ts", "sessionId", "itemInSession", "userId", "user_text", "reasons"))


# --------------------------------------------------------------------------- raw files

# Raw JSON types: whole numbers bigint, fractions double, everything else text.
LOG_JSON_DDL = ("artist string, auth string, firstName string, gender string, itemInSession bigint, "
                "lastName string, length double, level string, location string, method string, page string, "
                "registration double, sessionId bigint, song string, status bigint, ts bigint, userAgent string, "
                "userId string")
CATALOG_JSON_DDL = ("song_id string, num_songs bigint, artist_id string, artist_latitude double, "
                    "artist_longitude double, artist_location string, artist_name string, title string, "
                    "duration double, year bigint")


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Every daily log file under ``root`` at any depth, with ``source_file`` relative to ``root``."""
    return scan_json_tree(spark, root, LOG_JSON_DDL, relative_to=root)


def read_catalog_files(spark: SparkSession, root: str) -> DataFrame:
    """Every song record under ``root`` at any depth (files may hold several records)."""
    return scan_json_tree(spark, root, CATALOG_JSON_DDL, relative_to=root)


# --------------------------------------------------------------------------- job entry points

# --------------------------------------------------------------------------- job entry points
# Each takes a session and the folder holding the input tables.

def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_log")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def run_dim_songs_first(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs_first(_catalog(spark, root))


def run_dim_songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs_distinct(_catalog(spark, root))


def run_dim_artists_first(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists_first(_catalog(spark, root))


def run_dim_artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists_distinct(_catalog(spark, root))


def run_dim_users_latest(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_latest(_log(spark, root))


def run_dim_users_distinct(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_distinct(_log(spark, root))


def run_dim_time_millis(spark: SparkSession, root: str) -> DataFrame:
    return dim_time_millis(_log(spark, root))


def run_dim_time_seconds(spark: SparkSession, root: str) -> DataFrame:
    return dim_time_seconds(_log(spark, root))


def run_songplays_lookup(spark: SparkSession, root: str) -> DataFrame:
    return songplays_lookup(_log(spark, root), _catalog(spark, root))


def run_songplays_all_pages(spark: SparkSession, root: str) -> DataFrame:
    return songplays_all_pages(_log(spark, root), _catalog(spark, root))


def run_songplays_hashed(spark: SparkSession, root: str) -> DataFrame:
    return songplays_hashed(_log(spark, root), _catalog(spark, root))


def run_song_select_match(spark: SparkSession, root: str) -> DataFrame:
    return song_select_match(_log(spark, root), _catalog(spark, root))


def run_matched_plays(spark: SparkSession, root: str) -> DataFrame:
    return run_songplays_lookup(spark, root).where(F.col("artist_id").isNotNull())


def run_catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return catalog_duplicate_keys(_catalog(spark, root))


def run_duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_event_report(_log(spark, root))
