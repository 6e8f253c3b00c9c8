"""Keeping stored tables current from a stream of landed rows.

Landed rows are read as a file stream, and each micro-batch is merged into the stored
table (see `operators.merge`). The stream's checkpoint records which files were merged.
A micro-batch that is replayed after a failure changes nothing, so a restart neither
loses nor doubles rows. Keys are never dropped for age: deliveries weeks after their
trade date still replace older rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def run_upsert_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    merge: Callable[[DataFrame], None],
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Pass every file landed under `landing` to `merge`, then stop.

    Runs with an available-now trigger: everything landed so far is processed in
    micro-batches of `files_per_batch` files, and the query ends. Rerunning with the
    same checkpoint processes only newer files.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: merge(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
