"""Tables kept up to date in parts: new rows change only the parts they belong to.

``data/commit=<id>/part=<value>`` folders are written once and never changed.
Each entry of ``log`` names what has been taken in so far and, for every part, the
commit that holds its rows.  An entry appears in one step when all its data is
written.  So a reader always finds one whole state of the table, and a job that
stops halfway leaves no trace in it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentionkit.spark import data_files, file_names, publish_text, read_text

Merge = Callable[[DataFrame], DataFrame]
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
"""Spark's folder name for rows whose part is null."""
ROWS_PER_TASK = 500_000
"""Rows that one task merges and writes in a table with a key. They fit into its memory, however large the table is."""


class VersionedTable:
    """A table under ``root`` with rows of ``schema``, divided by the values of ``part``, such as days.

    All rows that a merge has to compare must belong to one part.  If they are
    also equal in one column, that column can be named as ``key``.  Rows then move
    once, to the task that merges and writes them, instead of once to be merged
    and once to be written.  Such a merge gets two more columns, ``part`` and
    ``task``, which it has to group by and to keep.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column, key: str | None = None):
        self.spark, self.schema, self.part, self.key = spark, schema, part, key
        self.data, self.log = os.path.join(root, "data"), os.path.join(root, "log")

    def version(self) -> int:
        """Number of the newest state; 0 if there is none yet."""
        return max((int(name.removesuffix(".json")) for name in file_names(self.spark, self.log)), default=0)

    def _entry(self, version: int) -> dict:
        return json.loads(read_text(self.spark, self._entry_path(version))) if version else {"taken": {}, "parts": {}}

    def _entry_path(self, version: int) -> str:
        return os.path.join(self.log, f"{version:010d}.json")

    def parts(self, version: int) -> dict[str, str]:
        """Every part at ``version`` with the commit that holds it. A commit's rows never change."""
        return self._entry(version)["parts"]

    def rows(self, parts: dict[str, str]) -> DataFrame:
        """The rows of some parts in some commits."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        folders = [os.path.join(self.data, f"commit={commit}", f"part={part}") for part, commit in sorted(parts.items())]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, version: int | None = None) -> DataFrame:
        """The whole table as it was at ``version``, by default the newest."""
        return self.rows(self.parts(self.version() if version is None else version))

    def superseded(self) -> list[str]:
        """Commits that the newest state no longer needs. Their folders may be deleted once no job reads an older state."""
        held = set(self.parts(self.version()).values())
        return sorted(c for c in (name.removeprefix("commit=") for name in file_names(self.spark, self.data)) if c not in held)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt over tasks of about ``ROWS_PER_TASK`` each, those of a part side by side and equal keys together.

        With the parts laid end to end, a row's place is a hash of its key within its part.
        """
        rows = rows.withColumn("part", self.part)
        # One row for each part.
        sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
        starts, total = [], 0
        for part, n in sizes:
            starts.append((part, total, n))
            total += n
        schema = T.StructType([T.StructField("__part", rows.schema["part"].dataType), T.StructField("__start", T.LongType()), T.StructField("__n", T.LongType())])
        starts = F.broadcast(self.spark.createDataFrame(starts, schema))
        place = F.col("__start") + F.pmod(F.xxhash64(self.key), F.col("__n"))
        placed = rows.join(starts, F.col("part").eqNullSafe(F.col("__part"))).withColumn("task", F.floor(place / ROWS_PER_TASK).cast("int"))
        return placed.drop("__part", "__start", "__n").repartitionById(max(1, -(-total // ROWS_PER_TASK)), F.col("task"))

    def _publish(self, version: int, parts: dict[str, str], rows: DataFrame, merge: Merge, taken: dict) -> bool:
        """Merges ``rows`` into ``parts`` and makes the result the next version, unless another job was first."""
        touched = {}
        if parts:
            # One value for each part that the new rows touch.
            found = {NO_VALUE if r.part is None else str(r.part) for r in rows.select(self.part.alias("part")).distinct().collect()}
            touched = {part: commit for part, commit in parts.items() if part in found}
        rows = rows.unionByName(self.rows(touched)) if touched else rows
        commit = uuid.uuid4().hex[:12]
        folder = os.path.join(self.data, f"commit={commit}")
        if self.key:
            merged = merge(self._dealt(rows)).drop("task")
        else:
            # Rebalancing gives a small part one file and splits a large one.
            merged = merge(rows).withColumn("part", self.part).hint("rebalance", "part")
        merged.write.partitionBy("part").parquet(folder)
        written = {name.removeprefix("part="): commit for name in file_names(self.spark, folder) if name.startswith("part=")}
        # A touched part that the merge left without rows is gone.
        parts = {part: held for part, held in parts.items() if part not in touched} | written
        return publish_text(self.spark, self._entry_path(version + 1), json.dumps({"taken": taken, "parts": parts}))

    def take_in(self, source: str, scan: Callable[..., DataFrame], merge: Merge) -> int:
        """Brings the table up to the files under ``source`` and returns its version.

        ``scan`` reads some of these files, and ``merge`` reduces the rows of a
        part, old and new, to the ones that count.  If a file taken in before has
        changed or gone, the table is built anew.
        """
        while True:
            version, files = self.version(), data_files(self.spark, source)
            entry = self._entry(version)
            if version and entry["taken"] == files:
                return version
            if any(files.get(name) != stamp for name, stamp in entry["taken"].items()):
                entry = {"taken": {}, "parts": {}}
            new = sorted(files.keys() - entry["taken"].keys())
            rows = scan(*new).select(*self.schema.names) if new else self.spark.createDataFrame([], self.schema)
            if self._publish(version, entry["parts"], rows, merge, files):
                return version + 1

    def apply_batch(self, rows: DataFrame, merge: Merge, batch_id: int) -> None:
        """Merges one micro-batch of a stream, unless it was merged before."""
        while True:
            version = self.version()
            entry = self._entry(version)
            if entry["taken"].get("batch", -1) >= batch_id or self._publish(version, entry["parts"], rows, merge, {"batch": batch_id}):
                return

    def is_applied(self, increment: str) -> bool:
        return increment in self._entry(self.version())["taken"]

    def apply_increment(self, rows: DataFrame, merge: Merge, increment: str) -> None:
        """Merges rows known by a name of their own, unless that name was merged before."""
        while True:
            version = self.version()
            entry = self._entry(version)
            if increment in entry["taken"] or self._publish(version, entry["parts"], rows, merge, entry["taken"] | {increment: ""}):
                return
