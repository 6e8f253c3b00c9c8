"""Download outcomes per run and feed, from the fetch log read as a stream.

A streaming aggregation keeps the counts per (run_id, feed) in the state
store of the checkpoint; each micro-batch emits the keys it changed with their
current totals, and the sink replaces those keys in the stored table. The
totals are absolute, so replaying a micro-batch after a restart rewrites the
same values and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorflow.operators.merge import upsert
from factorflow.sources.store import StageStore
from factorflow.sources.versions import VersionedTable

STATUS_COLUMNS = ("run_id", "feed", "requests", "ok", "empty", "error", "unfinished", "rows")
#: Parts of the kept counts. The state has a row for each run and feed, however long the log
#: is, and every task reports on all parts to the driver, so the reports grow with their square.
STATE_PARTS = 16


def request_counts(log: DataFrame) -> DataFrame:
    """Requests per (run_id, feed) by outcome, and the rows they reported."""
    status = F.col("status")
    return log.groupBy("run_id", "feed").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == "ok").alias("ok"),
        F.count_if(status == "empty").alias("empty"),
        F.count_if(status == "error").alias("error"),
        F.count_if(status.isNull()).alias("unfinished"),
        F.sum(F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint").alias("rows"),
    )


def run_fetch_status_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    store: StageStore,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Fold every fetch-log file landed under `landing` into the stored status table, then stop."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("_epoch", F.lit(batch_id).cast("bigint"))
        upsert(VersionedTable(store, table), fresh, ["run_id", "feed"], ["_epoch"], None)

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = (
        request_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", STATE_PARTS)
    try:
        query = writer.start()  # a stream keeps the settings that it starts with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    query.awaitTermination()
