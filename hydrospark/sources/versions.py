"""Stored tables that change in whole versions: readers see the old version until the new one is complete."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


class VersionedTable:
    """A Parquet table in ``folder`` whose parts are replaced by new files, never in place.

    ``part`` is a text expression over the rows that names each row's part, such as its month. A write puts the new
    parts into a folder of their own and then adds one small list that says where each part of the new version lies.
    That list is what counts: a run that dies before it leaves the old version as it was, and its files unread. If two
    writers add the same version, the second gets an error. Files of earlier versions stay.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, part: Column):
        self.spark, self.folder, self.schema, self.part = spark, folder, schema, part
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._lists = os.path.join(folder, "versions")

    def version(self) -> int:
        """The newest complete version; 0 before the first write."""
        lists = self._path(self._lists)
        names = [f.getPath().getName() for f in self._files.listStatus(lists)] if self._files.exists(lists) else []
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")), default=0)

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Each part's folder in a version, the newest one if none is given."""
        version = self.version() if version is None else version
        if not version:
            return {}
        stream = self._files.open(self._path(self._lists, f"{version}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def read(self, only: set[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows of a version, or of the parts named in ``only``. Other parts aren't opened."""
        folders = [os.path.join(self.folder, at) for name, at in sorted(self.parts(version).items()) if only is None or name in only]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` in place of all parts that they touch, keep the other parts, and return the new version."""
        before = self.version()
        data = os.path.join("data", uuid.uuid4().hex)
        columns = rows.columns
        (rows.withColumn("_part", self.part).repartition("_part", *columns[:1])  # a part is written by many tasks
         .write.partitionBy("_part").parquet(os.path.join(self.folder, data)))
        written = [f.getPath().getName() for f in self._files.listStatus(self._path(self.folder, data)) if f.isDirectory()]
        new = {name.removeprefix("_part="): f"{data}/{name}" for name in written}
        self._commit(before + 1, self.parts(before) | new)
        return before + 1

    def _commit(self, version: int, parts: dict[str, str]) -> None:
        draft = self._path(self._lists, f".{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        target = self._path(self._lists, f"{version}.json")
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another writer has added version {version} of {self.folder}")
