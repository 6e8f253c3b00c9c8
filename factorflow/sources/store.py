"""Stage tables that appear whole or not at all.

A stage is written to a hidden attempt folder beside its final place and then
renamed into place, so a reader never sees a half-written table and a rerun
after a stop recomputes exactly the stages whose table is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Of stage tables: texts and token ids take a good part less room than with Spark's default.
COMPRESSION = "zstd"


def storage_root(spark: SparkSession) -> str:
    """The shared folder the session names in `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: factorflow stores stage tables in that shared folder"
        )
    return root.rstrip("/")


class _FileSystem:
    """The Hadoop file system behind a path, so that HDFS, object stores and
    local disks are handled alike."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def names(self, path: str) -> list[str]:
        """Names of what lies directly in a folder; none if it does not exist."""
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))] if self.exists(path) else []

    def rename(self, src: str, dst: str) -> bool:
        parent = self._Path(dst).getParent()
        if parent is not None and not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)


class StageStore:
    """A folder of Parquet stage tables, each committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)
        self._scratch_made: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StageStore":
        """A new, empty store for one run of `job` under the shared folder."""
        return cls(spark, f"{storage_root(spark)}/factorflow/{job}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def children(self, name: str) -> list[str]:
        """Names of what lies directly in the folder `name`."""
        return self._fs.names(self.path(name))

    def complete(self, name: str) -> bool:
        return self._fs.exists(f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored table; a partitioned table without rows has no file to take a schema from, so give one."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as stage `name`, replacing nothing: the table must not exist yet."""
        final = self.path(name)
        attempt = f"{self.root}/_attempt-{name.replace('/', '-')}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)
        if not self._fs.rename(attempt, final):
            raise RuntimeError(f"could not commit stage table {final}")
        return self.read(name, df.schema if partition_by else None)

    def stage(
        self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """The stored table `name`, computing and committing it first when missing."""
        if self.complete(name):
            return self.read(name)
        return self.write(name, build(), partition_by)

    def scratch(self, name: str) -> str:
        """A new folder path under the store for intermediate files of one step."""
        path = f"{self.root}/_scratch-{name}-{uuid.uuid4().hex[:12]}"
        self._scratch_made.add(path)
        return path

    def remove_own(self, path: str) -> None:
        """Delete a scratch folder that this store object created in this run."""
        if path not in self._scratch_made:
            raise ValueError(f"refusing to delete {path}: not a scratch folder made in this run")
        self._fs.delete(path)
        self._scratch_made.discard(path)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> str:
        """Swap the folder `name` for the contents of `df`, which may read the old one.

        `df` is first committed in full to a new folder; only then is the old
        folder moved aside into a retired scratch folder and the new one renamed
        into its place. Retired copies are kept: the old table may come from an
        earlier run, and only the operator decides when it can go. Returns the
        folder path.
        """
        final = self.path(name)
        attempt = self.scratch(name)
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(attempt)
        retired = self.scratch(f"{name}-retired")
        if self._fs.exists(final) and not self._fs.rename(final, retired):
            raise RuntimeError(f"could not retire {final}")
        if not self._fs.rename(attempt, final):
            raise RuntimeError(f"could not commit stage table {final}")
        return final
