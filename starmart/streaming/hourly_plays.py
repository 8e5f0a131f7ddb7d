"""Streaming songplays per event-time hour, late rows included, upserted per window.

Each micro-batch writes, per (day, hour window, listener), its play counts to a
contribution log partitioned by day and batch. It then recomputes only the days it
touched from all their contributions and overwrites those day partitions of the
result. Late rows land in their own hour however late their file arrives; a replayed
batch overwrites its own contributions, so nothing is counted twice. Listener counts
are exact: the state is the set of (hour, listener) pairs, kept on shared storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.functions.columns import epoch_ms_to_timestamp
from starmart.plans import music
from starmart.streaming.batch_log import BatchLog
from starmart.streaming.star_refresh import LOG_JSON_DDL
from starmart.sources.tables import is_missing

CONTRIBUTION_DDL = "window_start timestamp_ntz, listener string, plays bigint, day date, batch_id bigint"
RESULT_DDL = "window_start timestamp_ntz, plays bigint, listeners bigint, day date"


def hourly_contributions(batch: DataFrame) -> DataFrame:
    p = batch.where((F.col("page") == music.PLAY_PAGE) & F.col("ts").isNotNull())
    hour = F.date_trunc("hour", epoch_ms_to_timestamp("ts")).cast("timestamp_ntz")
    listener = F.when(F.col("userId") != "", F.col("userId"))
    rows = p.select(hour.alias("window_start"), listener.alias("listener"))
    return rows.groupBy("window_start", "listener").agg(F.count(F.lit(1)).alias("plays")) \
        .withColumn("day", F.to_date("window_start"))


def hours_of(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("window_start", "day").agg(
        F.sum("plays").alias("plays"), F.count_distinct("listener").alias("listeners")) \
        .select("window_start", "plays", "listeners", "day")


class HourlyPlays:
    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.contributions = BatchLog(spark, f"{self.out}/contributions", StructType.fromDDL(CONTRIBUTION_DDL),
                                      partition_by=["day"])

    @property
    def result_path(self) -> str:
        return f"{self.out}/plays_per_hour"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        contrib = hourly_contributions(batch).persist()
        try:
            self.contributions.write(contrib, batch_id)
            days = [r[0] for r in contrib.select("day").distinct().collect()]  # at most a few days per batch
        finally:
            contrib.unpersist()
        if not days:
            return
        touched = self.contributions.read().where(F.col("day").isin(days))
        (hours_of(touched).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.result_path))

    def result(self) -> DataFrame:
        try:
            df = self.spark.read.schema(StructType.fromDDL(RESULT_DDL)).parquet(self.result_path)
        except AnalysisException as e:
            if not is_missing(e):
                raise
            df = self.spark.createDataFrame([], StructType.fromDDL(RESULT_DDL))
        return df.select("window_start", "plays", "listeners")


def start_hourly_plays(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                       schema: StructType | str = LOG_JSON_DDL, files_per_batch: int = 8,
                       available_now: bool = True) -> tuple[StreamingQuery, HourlyPlays]:
    job = HourlyPlays(spark, out)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).json(log_path)
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), job
