"""Stored tables that change without ever being half changed.

A table is a set of partition folders that are written once and never touched again,
and a list that names the folders of each partition. A change writes new folders, then a
new list under the next number; readers use the list with the highest number. A stop at
any point leaves the last complete list in force, so nothing is lost, and a repeated
change starts from there. One writer at a time changes a table.

A partition may have several folders, one for each batch that was merged into it. Readers
then keep the preferred row of each key, so a merge writes its batch alone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorflow.operators.grouping import keep_latest
from factorflow.sources.store import StageStore

#: A partition with so many folders is rewritten as one.
MOST_FOLDERS = 16
_PARTITION = "_partition"


class VersionedTable:
    """The table `name` of a store."""

    def __init__(self, store: StageStore, name: str):
        self.store, self.name = store, name

    def _version(self) -> int:
        return max((int(n) for n in self.store.children(f"{self.name}/lists") if n.isdigit()), default=0)

    def _list(self) -> tuple[dict[str, list[str]], dict]:
        """Folders of each partition, by its folder name, and the table's schema, with the key and order of merged rows."""
        version = self._version()
        folders: dict[str, list[str]] = {}
        about: dict = {}
        for r in self.store.read(f"{self.name}/lists/{version}").collect() if version else []:
            if r["partition"] is None:
                about = json.loads(r["folder"])
            else:
                folders.setdefault(r["partition"], []).append(r["folder"])
        return folders, about

    def exists(self) -> bool:
        return self._version() > 0

    def partitions(self) -> list[str]:
        """The partition values that the table holds, as text."""
        return [p.removeprefix(f"{_PARTITION}=") for p in self._list()[0] if p]

    def _rows(self, folders: dict[str, list[str]], about: dict) -> DataFrame:
        if not about:
            raise ValueError(f"table {self.name} does not exist yet")
        paths = [self.store.path(f"{folder}/{p}".rstrip("/")) for p, several in folders.items() for folder in several]
        schema = StructType.fromJson(about)
        return self.store.spark.read.schema(schema).parquet(*paths) if paths else self.store.spark.createDataFrame([], schema)

    def deliveries(self) -> DataFrame:
        """The rows of every merged batch: a key may have several."""
        return self._rows(*self._list())

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """The current rows, of some partitions or of all."""
        folders, about = self._list()
        if partitions is not None:
            names = [f"{_PARTITION}={p}" for p in partitions]
            folders = {p: folders[p] for p in names if p in folders}
        rows = self._rows(folders, about)
        return keep_latest(rows, about["key"], about["order"]) if "key" in about else rows

    def _write(self, df: DataFrame, partition: str | None) -> dict[str, list[str]]:
        """Write `df` to a new folder, which no list names yet; returns it for each partition that has rows."""
        folder = f"{self.name}/data/{uuid.uuid4().hex}"
        if partition is None:
            self.store.write(folder, df)
            return {"": [folder]}
        self.store.write(folder, df.withColumn(_PARTITION, F.col(partition)), [_PARTITION])
        return {p: [folder] for p in self.store.children(folder) if p.startswith(_PARTITION)}

    def _publish(self, folders: dict[str, list[str]], about: dict) -> None:
        rows = [(p, folder) for p, several in folders.items() for folder in several]
        listed = self.store.spark.createDataFrame([*rows, (None, json.dumps(about))], "partition string, folder string").coalesce(1)
        self.store.write(f"{self.name}/lists/{self._version() + 1}", listed)

    def replace(self, df: DataFrame, partition: str | None = None) -> None:
        """Replace the partitions that `df` has rows of; without `partition`, the whole table.

        `df` may read the table itself. Partition values are plain text such as 2024-03.
        """
        written = self._write(df, partition)
        folders, about = self._list()
        self._publish(written if partition is None else folders | written, about | df.schema.jsonValue())

    def merge(self, batch: DataFrame, key: Sequence[str], order: Sequence[str], partition: str | None = None) -> None:
        """Add `batch`; of each `key`, readers then see the row that is largest in `order`.

        Stored rows are rewritten only where `MOST_FOLDERS` batches have come together.
        """
        folders, about = self._list()
        if about:
            batch = self._rows({}, about).unionByName(batch)
        written = self._write(batch, partition)
        folders |= {p: [*folders.get(p, []), *new] for p, new in written.items()}
        about = batch.schema.jsonValue() | {"key": list(key), "order": list(order)}
        self._publish(folders, about)
        full = {p: folders[p] for p in written if len(folders[p]) >= MOST_FOLDERS}
        if full:
            self._publish(folders | self._write(keep_latest(self._rows(full, about), key, order), partition), about)
