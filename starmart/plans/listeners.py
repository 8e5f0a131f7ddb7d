"""Reports on listeners over time and on what they hear together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import epoch_ms_to_timestamp
from starmart.operators.keys import dense_sequence, sort_key
from starmart.plans import music
from starmart.session import work_path
from starmart.sources.tables import read_table

HOUR_MS = 3_600_000
STATE = ["firstName", "lastName", "gender", "level"]
#: A session with more songs than this is compared in parts of about this size.
PART_SONGS = 500


def dim_users_history(log: DataFrame) -> DataFrame:
    """One row per period in which a user's name, gender and level stayed the same.

    Plays are first reduced to runs of equal state within each user's hours, so a user with a large share of all plays
    spreads over as many tasks as they have active hours. An hour with one state is one run; only the plays of other
    hours are put in order. Only runs are ordered per user.
    """
    p = music.accepted_plays(log).withColumn("hour", F.floor(F.col("ts") / HOUR_MS))
    state = F.struct(*STATE)
    states = (p.groupBy("userId", "hour", *STATE).agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("plays"))
              .withColumn("states", F.count(F.lit(1)).over(Window.partitionBy("userId", "hour"))))
    whole = states.where("states = 1").select("userId", "hour", F.lit(1).cast("long").alias("run"), state.alias("state"), "ts", "plays")
    p = p.join(states.where("states > 1").select("userId", "hour"), ["userId", "hour"], "left_semi")
    in_hour = Window.partitionBy("userId", "hour").orderBy(*sort_key(["ts", "sessionId", "itemInSession", *STATE]))
    begins = ~state.eqNullSafe(F.lag(state).over(in_hour))
    runs = (p.withColumn("state", state).withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_hour))
            .groupBy("userId", "hour", "run").agg(F.first("state").alias("state"), F.min("ts").alias("ts"), F.count(F.lit(1)).alias("plays"))
            .unionByName(whole))
    per_user = Window.partitionBy("userId").orderBy("hour", "run")
    changes = ~F.col("state").eqNullSafe(F.lag("state").over(per_user))
    periods = (runs.withColumn("changes", changes.cast("int")).withColumn("version", F.sum("changes").over(per_user).cast("int"))
               .groupBy("userId", "version").agg(F.first("state").alias("state"), F.min("ts").alias("valid_from"), F.sum("plays").alias("plays")))
    following = F.lead("valid_from").over(Window.partitionBy("userId").orderBy("version"))
    return periods.select(F.col("userId").alias("user_id"), "version", F.col("state.firstName").alias("first_name"),
                          F.col("state.lastName").alias("last_name"), "state.gender", "state.level", "valid_from",
                          following.alias("valid_to"), "plays")


def listener_retention(log: DataFrame) -> DataFrame:
    """Listeners of each starting week who still play songs in later weeks, and their share."""
    week = F.date_trunc("week", epoch_ms_to_timestamp("ts")).cast("date")
    active = music.accepted_plays(log).select("userId", week.alias("week")).distinct()
    started = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counted = started.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("listeners"))
    # Everyone in a cohort is active in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counted.select("cohort_week", "weeks_later", size.alias("cohort_size"), "listeners", (F.col("listeners") / size).alias("share"))


def songs_heard_together(log: DataFrame, companions: int = 10) -> DataFrame:
    """For every song, the songs that share most sessions with it.

    Songs are numbered in name order, so the pairs are narrow and ties by name are ties by number. A session that holds
    very many songs is cut into parts, and each pair of parts is joined on its own.
    """
    spark = log.sparkSession
    folder = work_path(spark, "songs_heard_together")
    heard = log.where((F.col("page") == music.PLAY_PAGE) & F.col("sessionId").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    dense_sequence(heard.select("artist", "song").distinct(), sort_key(["artist", "song"]), "number").write.parquet(f"{folder}/songs")
    songs = spark.read.schema("artist string, song string, number long").parquet(f"{folder}/songs")
    heard.select("sessionId", "artist", "song").distinct().join(songs, ["artist", "song"]).select("sessionId", "number").write.parquet(f"{folder}/sessions")
    sessions = spark.read.schema("sessionId long, number long").parquet(f"{folder}/sessions")

    parts = F.ceil(F.count(F.lit(1)) / PART_SONGS).cast("int")
    sized = sessions.join(sessions.groupBy("sessionId").agg(parts.alias("parts")), "sessionId")
    own = F.pmod(F.hash("number"), F.col("parts"))
    left = sized.select("sessionId", own.alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"), F.col("number").alias("a"))
    right = sized.select("sessionId", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), own.alias("j"), F.col("number").alias("b"))
    shared = left.join(right, ["sessionId", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    both = shared.select(F.explode(F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("other"), "sessions"),
                                           F.struct(F.col("b").alias("number"), F.col("a").alias("other"), "sessions"))).alias("p")).select("p.*")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("sessions"), "other"))
    best = both.withColumn("rank", rank).where(F.col("rank") <= companions)
    names = songs.select(F.col("artist").alias("other_artist"), F.col("song").alias("other_song"), F.col("number").alias("other"))
    return best.join(songs, "number").join(names, "other").select("artist", "song", "rank", "other_artist", "other_song", "sessions")


def listening_dashboard_cube(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Plays, listeners and songs by month, region, gender and level, with every subtotal.

    ``summed_over`` names the dimensions that a row adds up; in the others, null is a value. Plays are first
    reduced to one row per listener and one per song within each combination, and only these are expanded for the subtotals.
    """
    dimensions = ["month", "region", "gender", "level"]
    month = F.date_format(epoch_ms_to_timestamp("start_time"), "yyyy-MM")
    region = F.trim(F.substring_index("location", ",", -1))
    plays = fact.groupBy(month.alias("month"), region.alias("region"), "level", "user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    known = plays.join(users.select("user_id", "gender"), "user_id", "left")
    listener = F.struct("user_id", F.lit(None).cast("string").alias("song_id"), "plays")
    song = F.struct(F.lit(None).cast("int").alias("user_id"), "song_id", F.lit(0).cast("long").alias("plays"))
    reduced = (known.select(*dimensions, F.inline(F.array(listener, song))).groupBy(*dimensions, "user_id", "song_id")
               .agg(F.sum("plays").alias("plays")))
    summed = F.concat_ws(",", *(F.when(F.grouping(c) == 1, F.lit(c)) for c in dimensions))
    return (reduced.cube(*dimensions).agg(summed.alias("summed_over"), F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners"),
                                          F.count_distinct("song_id").alias("songs"))
            .select("summed_over", *dimensions, "plays", "listeners", "songs"))


# --------------------------------------------------------------------------- job entry points

def run_dim_users_history(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_history(read_table(spark, root, "listen_log"))


def run_listener_retention(spark: SparkSession, root: str) -> DataFrame:
    return listener_retention(read_table(spark, root, "listen_log"))


def run_songs_heard_together(spark: SparkSession, root: str) -> DataFrame:
    return songs_heard_together(read_table(spark, root, "listen_log"))


def run_listening_dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "listen_log")
    return listening_dashboard_cube(music.songplays_rows(log, read_table(spark, root, "song_catalog")), music.dim_users_latest(log))
