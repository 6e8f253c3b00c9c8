"""Landed vendor extracts, one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw tables a downloader lands, by name.
LANDED = ("stock_daily", "valuation", "index_constituents", "index_daily", "fetch_log", "stock_industry")


@dataclass(frozen=True)
class LandedTables:
    """Lazy readers over a folder holding `<name>.parquet` for each landed table.

    Reads are plain Parquet scans: Spark prunes the columns each stage uses and
    pushes its filters into the scan.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def fingerprint(self) -> str:
        """Sizes and modification times of the landed files, as text.

        Listed through the Hadoop file system of the folder; only metadata is read.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        parts = []
        for name in LANDED:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                parts.append(f"{name}:absent")
                continue
            files = fs.listFiles(path, True)
            while files.hasNext():
                st = files.next()
                parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
        return ";".join(sorted(parts))

    @property
    def stock_daily(self) -> DataFrame:
        return self.read("stock_daily")

    @property
    def valuation(self) -> DataFrame:
        return self.read("valuation")

    @property
    def index_constituents(self) -> DataFrame:
        return self.read("index_constituents")

    @property
    def index_daily(self) -> DataFrame:
        return self.read("index_daily")

    @property
    def fetch_log(self) -> DataFrame:
        return self.read("fetch_log")

    @property
    def stock_industry(self) -> DataFrame:
        return self.read("stock_industry")


def union_extracts(frames: Sequence[DataFrame]) -> DataFrame:
    """Append extracts by column name, keeping duplicates.

    Extracts of different layouts (an older one without a column) line up by
    name; a missing column is NULL.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def tag_symbol_from_path(
    df: DataFrame, pattern: str = r"/([0-9]{1,6})(\.[A-Za-z]+)?(/[^/]*)?$", column: str = "ts_code"
) -> DataFrame:
    """Stamp each row of per-symbol extracts with the code in its path.

    The default pattern takes the code from a per-symbol file (`.../000001.csv`)
    or a per-symbol folder of part files (`.../000001.parquet/part-...`). Uses
    the file source's hidden `_metadata.file_path`, so it must be applied
    directly to a file scan; the first group of `pattern` is the code.
    """
    return df.withColumn(column, F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))
