"""Analytic reports over the row-store fact and the activity log.

Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a distributed
take-ordered: each task keeps its own k best rows and only those reach the final
merge. Distinct counts use exact two-phase aggregation unless the report is an
estimate, in which case mergeable HLL sketches are built per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import epoch_ms_to_timestamp, weekday_number
from starmart.operators.keys import sort_key
from starmart.plans import music
from starmart.sources.tables import read_table

SKETCH_LG_K = 14  # 16k HLL buckets: about 0.8% standard error per estimate


def top_users_by_level(fact: DataFrame, level: str = "paid", k: int = 5) -> DataFrame:
    """The k users with most songplays on ``level``; ties by smaller user_id."""
    counts = fact.where(F.col("level") == level).groupBy("user_id").agg(F.count(F.lit(1)).alias("song_plays"))
    return counts.orderBy(F.col("song_plays").desc(), F.col("user_id").asc()).limit(k)


def user_agent_platforms(fact: DataFrame, width: int = 30, k: int = 10) -> DataFrame:
    """The k most frequent ``width``-character user-agent prefixes with their play counts."""
    prefix = F.left(F.col("user_agent"), F.lit(width)).alias("prefix")
    counts = fact.where(F.col("user_agent").isNotNull()).groupBy(prefix).agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.col("plays").desc(), F.col("prefix").asc()).limit(k)


def top_songs_by_plays(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played matched songs with their titles; ties by smaller song_id."""
    counts = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    return top.join(songs.select("song_id", "title"), "song_id", "left") \
        .select("song_id", "title", "plays").orderBy(F.col("plays").desc(), "song_id")


def top_artists_by_plays(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artists with their distinct listeners; ties by smaller artist_id."""
    counts = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    top = counts.orderBy(F.col("plays").desc(), F.col("artist_id").asc()).limit(k)
    return top.join(artists.select("artist_id", "name"), "artist_id", "left") \
        .select("artist_id", "name", "plays", "listeners").orderBy(F.col("plays").desc(), "artist_id")


def plays_by_hour_of_day(fact: DataFrame) -> DataFrame:
    """Songplays and distinct listeners per UTC hour of day."""
    hour = F.hour(epoch_ms_to_timestamp("start_time")).alias("hour")
    return fact.groupBy(hour).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def plays_by_weekday(fact: DataFrame) -> DataFrame:
    """Songplays per weekday (Monday = 0) and level."""
    wd = weekday_number(epoch_ms_to_timestamp("start_time"), "monday0").alias("weekday")
    return fact.groupBy(wd, "level").agg(F.count(F.lit(1)).alias("plays"))


def daily_active_listeners(fact: DataFrame) -> DataFrame:
    """Distinct listeners, plays and paid plays per UTC day."""
    day = F.to_date(epoch_ms_to_timestamp("start_time")).alias("date")
    return fact.groupBy(day).agg(F.count_distinct("user_id").alias("listeners"),
                                 F.count(F.lit(1)).alias("plays"),
                                 F.count_if(F.col("level") == "paid").alias("paid_plays"))


def level_share_by_day(fact: DataFrame) -> DataFrame:
    """Plays, paid plays and the paid share per UTC day."""
    day = F.to_date(epoch_ms_to_timestamp("start_time")).alias("date")
    daily = fact.groupBy(day).agg(F.count(F.lit(1)).alias("plays"),
                                  F.count_if(F.col("level") == "paid").alias("paid_plays"))
    return daily.withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def catalog_match_rate_by_day(fact: DataFrame) -> DataFrame:
    """Per UTC day: fact plays, plays matched to a catalogue song, and the share."""
    day = F.to_date(epoch_ms_to_timestamp("start_time")).alias("date")
    daily = fact.groupBy(day).agg(F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched"))
    return daily.withColumn("match_rate", F.col("matched") / F.col("plays"))


def daily_active_listeners_approx(log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Plays and an HLL estimate of distinct listeners per UTC day, straight from the log.

    Sketches are built per task and merged, so the report costs one pass and a
    shuffle of one small sketch per day and task.
    """
    p = log.where((F.col("page") == music.PLAY_PAGE) & F.col("ts").isNotNull())
    listener = F.when(F.col("userId") != "", F.col("userId"))
    day = F.to_date(epoch_ms_to_timestamp("ts")).alias("date")
    daily = p.groupBy(day).agg(F.count(F.lit(1)).alias("plays"),
                               F.hll_sketch_agg(listener, lg_k).alias("sketch"))
    return daily.select("date", "plays", F.hll_sketch_estimate("sketch").cast("double").alias("listeners_estimate"))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per session: plays, distinct users, first and last ts, seconds played."""
    p = log.where((F.col("page") == music.PLAY_PAGE) & F.col("ts").isNotNull() & F.col("sessionId").isNotNull())
    return p.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("length").cast("double").alias("seconds"))


def session_length_quantiles_approx(log: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of plays per session (rank error about N / accuracy)."""
    per_session = session_summary(log).select("plays")
    stats = per_session.agg(F.percentile_approx("plays", list(probabilities), accuracy).alias("q"),
                            F.count(F.lit(1)).alias("sessions"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("v"))
    return stats.select(F.explode(pairs).alias("x"), "sessions").select(
        F.col("x.p").alias("p"), F.col("x.v").cast("double").alias("plays_estimate"), "sessions")


CHANGE_ORDER = ["ts", "sessionId", "itemInSession", "level"]


def user_level_changes(log: DataFrame) -> DataFrame:
    """Users whose level changed between consecutive plays: count, first and last level, first change.

    Plays are ordered per user by (ts, sessionId, itemInSession, level), nulls last.
    The plays are range-partitioned on (user, order) and checkpointed, so even a user
    holding a large share of all plays is spread over many tasks. Consecutive plays
    are compared within each (partition, user) run with ``lag``; each run's first
    play is compared with the last play of the user's previous run through a small
    table of one row per (partition, user).
    """
    p = log.where((F.col("page") == music.PLAY_PAGE) & F.col("ts").isNotNull()
                  & F.col("userId").isNotNull() & (F.col("userId") != ""))
    p = p.select("userId", "ts", "sessionId", "itemInSession", "level")
    order = sort_key(["userId", *CHANGE_ORDER])
    ranged = (p.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id()).checkpoint(eager=True))
    within = Window.partitionBy("__part", "userId").orderBy(*sort_key(CHANGE_ORDER))
    steps = ranged.select("userId", "ts", "sessionId", "itemInSession", "level",
                          F.lag("level").over(within).alias("prev"))
    inner = steps.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("level"))) \
        .select("userId", "ts", "sessionId", "itemInSession")

    key = [F.col(c).isNull() for c in CHANGE_ORDER]
    packed = F.struct(key[0].alias("n0"), F.col("ts"), key[1].alias("n1"), F.col("sessionId"),
                      key[2].alias("n2"), F.col("itemInSession"), key[3].alias("n3"), F.col("level"))
    runs = ranged.groupBy("__part", "userId").agg(F.min(packed).alias("first"), F.max(packed).alias("last"))
    across = Window.partitionBy("userId").orderBy("__part")  # at most one row per partition per user
    runs = runs.select("userId", "first", "last", F.lag("last.level").over(across).alias("prev_run_level"))
    boundary = runs.where(F.col("prev_run_level").isNotNull() & (F.col("prev_run_level") != F.col("first.level"))) \
        .select("userId", "first.ts", "first.sessionId", "first.itemInSession")

    changes = inner.unionByName(boundary)
    change_key = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("sessionId").isNull(), F.col("sessionId"),
                          F.col("itemInSession").isNull(), F.col("itemInSession"))
    counted = changes.groupBy("userId").agg(F.count(F.lit(1)).alias("changes"),
                                            F.min(change_key).alias("first_change"))
    ends = runs.groupBy("userId").agg(F.min("first").alias("f"), F.max("last").alias("l"))
    return counted.join(ends, "userId").select(
        "userId", "changes", F.col("f.level").alias("first_level"), F.col("l.level").alias("last_level"),
        F.col("first_change.ts").alias("first_change_ts"))


def unmatched_songs_top(matched: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (artist, song) pairs of fact plays that found no catalogue entry."""
    misses = matched.where(F.col("song_id").isNull())
    counts = misses.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.col("plays").desc(), F.col("artist").asc_nulls_last(),
                          F.col("song").asc_nulls_last()).limit(k)


# --------------------------------------------------------------------------- job entry points

def _fact(spark: SparkSession, root: str) -> DataFrame:
    """The row-store fact's rows; the reports never read its ids, so none are assigned."""
    return music.songplays_rows(read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog"))


def _plays(spark: SparkSession, root: str) -> DataFrame:
    """The same rows without their catalogue match, for reports that only count plays and listeners."""
    p = music.accepted_plays(read_table(spark, root, "listen_log"))
    return p.select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
                    F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def run_top_users_by_level(spark: SparkSession, root: str, level: str = "paid") -> DataFrame:
    return top_users_by_level(_plays(spark, root), level)


def run_user_agent_platforms(spark: SparkSession, root: str) -> DataFrame:
    return user_agent_platforms(_plays(spark, root))


def run_top_songs_by_plays(spark: SparkSession, root: str) -> DataFrame:
    return top_songs_by_plays(_fact(spark, root), music.run_dim_songs_first(spark, root))


def run_top_artists_by_plays(spark: SparkSession, root: str) -> DataFrame:
    return top_artists_by_plays(_fact(spark, root), music.run_dim_artists_first(spark, root))


def run_plays_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour_of_day(_plays(spark, root))


def run_plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_weekday(_plays(spark, root))


def run_daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_listeners(_plays(spark, root))


def run_level_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return level_share_by_day(_plays(spark, root))


def run_catalog_match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return catalog_match_rate_by_day(_fact(spark, root))


def run_daily_active_listeners_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_listeners_approx(read_table(spark, root, "listen_log"))


def run_session_summary(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(read_table(spark, root, "listen_log"))


def run_session_length_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return session_length_quantiles_approx(read_table(spark, root, "listen_log"))


def run_user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return user_level_changes(read_table(spark, root, "listen_log"))


def run_unmatched_songs_top(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    return unmatched_songs_top(music.songplays_matched(log, catalog))

