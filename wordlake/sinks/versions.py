"""A table whose loads add files only, with every load a version that can be read by number.

Layout under ``root``:

* ``data/write=<id>/load=<name>/<partition>=<value>/``  the files of one load;
* ``loads/<id>``           the folders in use before a write, and the new ones of each of its loads;
* ``versions/<number>``    which of these folders a version consists of, a small text file made last: a list of them, or
  a write and the number of its loads that the version holds;
* ``removed/<number>``     marks a version that may no longer be read.

Versions share the files of the loads they have in common.  A write that stops leaves no version behind, and readers of
a version are not disturbed by later ones.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.sinks.tables import new_snapshot_name
from wordlake.sources import fs


class RemovedVersionError(LookupError):
    """A version that doesn't exist or was removed."""


class VersionedTable:
    """``order`` names the columns by which each file is sorted."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: str, order: list[str]):
        self.spark, self.root, self.schema, self.partition_by, self.order = spark, root, schema, partition_by, order
        self._made: set[str] = set()
        self._listed: tuple[list[str], DataFrame] | None = None

    def versions(self) -> list[int]:
        """Numbers of the versions that can be read, oldest first."""
        removed = set(fs.list_names(self.spark, f"{self.root}/removed"))
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/versions") if n not in removed)

    def folders(self, version: int | None = None) -> list[str]:
        """The folders of a version (the latest if not given), relative to ``data``; none before the first load."""
        known = self.versions()
        if version is None:
            version = known[-1] if known else 0
        elif version not in known:
            raise RemovedVersionError(f"version {version} of {self.root} can't be read")
        if not version:
            return []
        stored = json.loads(fs.read_text(self.spark, f"{self.root}/versions/{version}"))
        if isinstance(stored, list):
            return stored
        write = json.loads(fs.read_text(self.spark, f"{self.root}/loads/{stored['write']}"))
        return write["before"] + [folder for load in write["loads"][: stored["loads"]] for folder in load]

    def read(self, version: int | None = None) -> DataFrame:
        paths = [f"{self.root}/data/{folder}" for folder in self.folders(version)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        # Stored files never change, so the many folders of a version are listed once while it is in use.
        if self._listed is None or self._listed[0] != paths:
            rows = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths)
            self._listed = paths, rows.select(*self.schema.names)
        return self._listed[1]

    def _write(self, rows: DataFrame, load: str) -> dict[str, list[str]]:
        """Write rows, dealt over tasks as they are, in one job; returns the new folders of each load.

        The tasks put their files in place themselves (version 2 of the commit), as no reader looks before a version is made.
        """
        write = f"write={new_snapshot_name().removeprefix('v=')}"
        (rows.select(*self.schema.names, load).sortWithinPartitions(load, self.partition_by, *self.order).withColumnRenamed(load, "load")
         .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("load", self.partition_by).parquet(f"{self.root}/data/{write}"))
        self._made.add(write)
        loads = [n for n in fs.list_names(self.spark, f"{self.root}/data/{write}") if n.startswith("load=")]
        return {n: [f"{write}/{n}/{p}" for p in fs.list_names(self.spark, f"{self.root}/data/{write}/{n}")] for n in sorted(loads)}

    def _commit(self, contents: list) -> list[int]:
        """Make a version of each of ``contents``, in order; returns their numbers."""
        first = max((int(n) for n in fs.list_names(self.spark, f"{self.root}/versions")), default=0) + 1
        for number, content in enumerate(contents, first):
            fs.write_text(self.spark, f"{self.root}/versions/{number}", json.dumps(content))
        return list(range(first, first + len(contents)))

    def append(self, rows: DataFrame, load: str, loads: list | None = None) -> list[int]:
        """Add rows; each value of column ``load``, in order, becomes a load and a version of its own.

        ``loads`` lists the values if some of them may have no rows.
        """
        before = self.folders()
        written = self._write(rows.hint("rebalance", load, self.partition_by), load)
        names = written if loads is None else [f"load={value}" for value in loads]
        # The folders are listed once for all loads: a full list per version would grow with the square of their number.
        write = new_snapshot_name().removeprefix("v=")
        text = json.dumps({"before": before, "loads": [written.get(name, []) for name in names]})
        fs.write_text(self.spark, f"{self.root}/loads/{write}", text)
        return self._commit([{"write": write, "loads": n} for n in range(1, len(names) + 1)])

    def files(self) -> DataFrame:
        """Size of each data file of the latest version, by partition."""
        listed = self.read().select(F.col(self.partition_by), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
        return listed.groupBy(self.partition_by, "path").agg(F.max("size").alias("size"), F.count("*").alias("rows"))

    def compact(self, target_size: int) -> int | None:
        """Merge each partition's small files into files of about ``target_size`` bytes, as a new version.

        Partitions with at most one file under half that size stay as they are; None if that holds for all.
        """
        small = F.count_if(F.col("size") < target_size / 2)
        wanted = self.files().groupBy(self.partition_by).agg(small.alias("small"), F.sum("size").alias("size")).where("small > 1").collect()
        if not wanted:
            return None
        # One row per partition value, such as a date, so the list is short.
        parts = self.spark.createDataFrame(
            [(row[0], max(1, math.floor(row["size"] / target_size))) for row in wanted],
            T.StructType([self.schema[self.partition_by], T.StructField("_files", T.IntegerType())]))
        rows = self.read().join(F.broadcast(parts.withColumnRenamed(self.partition_by, "_part")), F.col(self.partition_by).eqNullSafe(F.col("_part")))
        spread = F.pmod(F.xxhash64(*self.schema.names), F.col("_files"))
        merged = self._write(rows.withColumn("_load", F.lit("merged")).repartition(self.partition_by, spread), "_load")
        new = [folder for folders in merged.values() for folder in folders]
        replaced = {folder.rsplit("/", 1)[1] for folder in new}
        return self._commit([[f for f in self.folders() if f.rsplit("/", 1)[1] not in replaced] + new])[0]

    def expire(self, keep: int, in_use: tuple[int, ...] = ()) -> list[str]:
        """Remove all versions but the latest ``keep`` (one at least) and those in use.

        Returns the folders that no remaining version needs.  Those that this object wrote are deleted; older ones are
        left to the storage's owner.
        """
        known = self.versions()
        gone = [n for n in known[: len(known) - max(keep, 1)] if n not in in_use]
        before = {folder for n in known for folder in self.folders(n)}
        for number in gone:
            fs.write_text(self.spark, f"{self.root}/removed/{number}", "")
        unneeded = sorted(before - {folder for n in self.versions() for folder in self.folders(n)})
        for folder in unneeded:
            if folder.split("/", 1)[0] in self._made:
                fs.delete(self.spark, f"{self.root}/data/{folder}")
        return unneeded
