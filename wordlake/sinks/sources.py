"""Rows kept per source, and tables derived from them, without ever rewriting a stored file.

A source is anything delivered as a whole: a file, a micro-batch, the first load
of a table.  Each run that brings new sources is one attempt, which writes only
new folders::

    <root>/sources/attempt=<id>/   the sources it brings, with their versions
    <root>/<dataset>/attempt=<id>/ its rows
    <root>/complete/<id>           an empty file, made last

Readers see only attempts whose ``complete`` file exists, and of each source only
the rows of its newest version.  So a run that stops between any two steps
changes nothing, and the next run brings the same sources again; a replayed
source is skipped, and a newer delivery takes the place of an older one even if
it holds no rows.  One run at a time may write to a root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.operators.joins import ns_join
from wordlake.sinks.tables import new_snapshot_name
from wordlake.sources import fs

TAGS = ["_source", "_version"]


class Attempt:
    """The new sources of one run; its rows count once ``complete`` was called."""

    def __init__(self, store: SourceStore, name: str):
        self._store, self._name = store, name

    def _folder(self, dataset: str) -> str:
        return f"{self._store.root}/{dataset}/attempt={self._name}"

    @property
    def sources(self) -> DataFrame:
        """``_source`` and ``_version`` of what this run brings."""
        return self._store.spark.read.parquet(self._folder("sources"))

    def of_sources(self, tagged: DataFrame) -> DataFrame:
        """The rows of a tagged table that belong to this run's sources."""
        return tagged.join(self.sources, TAGS, "left_semi")

    def write(self, dataset: str, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write rows of this run and read them back."""
        writer = rows.hint("rebalance", *([partition_by] if partition_by else [])).write
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(self._folder(dataset))
        return self._store.spark.read.schema(rows.schema).parquet(self._folder(dataset)).select(*rows.columns)

    def complete(self) -> None:
        fs.write_text(self._store.spark, f"{self._store.root}/complete/{self._name}", "")


class SourceStore:
    """All complete attempts under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _complete(self, dataset: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of a dataset in complete attempts; their names are one per run, so listed."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        names = fs.list_names(self.spark, f"{self.root}/complete")
        return reader.parquet(f"{self.root}/{dataset}").where(F.col("attempt").isin(names))

    def is_empty(self) -> bool:
        return not fs.list_names(self.spark, f"{self.root}/complete")

    def applied(self) -> DataFrame:
        """The newest version of each source, and the attempt that brought it."""
        newest = F.max(F.struct("_version", "attempt")).alias("_newest")
        return self._complete("sources").groupBy("_source").agg(newest).select("_source", "_newest.*")

    def begin(self, sources: DataFrame) -> Attempt | None:
        """Start an attempt with the sources that are new or newer than stored ones; None if there are none."""
        newest = sources.groupBy("_source").agg(F.max("_version").alias("_version"))
        if not self.is_empty():
            stored = self.applied().select("_source", F.col("_version").alias("_stored"))
            newest = newest.join(stored, "_source", "left").where("_stored IS NULL OR _stored < _version").drop("_stored")
        attempt = Attempt(self, new_snapshot_name().removeprefix("v="))
        return attempt if attempt.write("sources", newest.select(*TAGS)).limit(1).count() else None

    def live(self, dataset: str, schema: T.StructType) -> DataFrame:
        """Rows of each source's newest version, with their tags; ``schema`` is that of the written rows."""
        if self.is_empty():
            return self.spark.createDataFrame([], schema)
        rows = self._complete(dataset, T.StructType(schema.fields + [T.StructField("attempt", T.StringType())]))
        return rows.join(self.applied(), [*TAGS, "attempt"], "left_semi").select(*schema.names)


class DerivedTable:
    """A table computed from source rows, kept current for the keys that a run touches.

    ``rebuild`` maps source rows to result rows key by key and keeps the ``key``
    columns.  Each run computes and writes the results of touched keys only; a
    reader takes each key's newest results.  ``prune`` names the column that
    partitions the stored source rows (a date or a bucket of keys, so its
    distinct values are few); only partitions with touched keys are read.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], prune: str, rebuild: Callable[[DataFrame], DataFrame]):
        self.store, self.key, self.prune, self.rebuild = SourceStore(spark, root), key, prune, rebuild

    def apply(self, rows: DataFrame, sources: DataFrame) -> bool:
        """Bring tagged ``rows`` of ``sources``; False if all of these were applied before."""
        attempt = self.store.begin(sources)
        if attempt is None:
            return False
        new = attempt.write("rows", attempt.of_sources(rows), self.prune)
        old = self.store.live("rows", rows.schema)
        replaced = old.join(attempt.sources, "_source", "left_semi")
        keys = list(dict.fromkeys([*self.key, self.prune]))
        touched = attempt.write("touched", new.select(*keys).union(replaced.select(*keys)).distinct())
        parts = [r[0] for r in touched.select(self.prune).distinct().collect()]
        in_parts = F.col(self.prune).isin([p for p in parts if p is not None])
        if None in parts:
            in_parts = in_parts | F.col(self.prune).isNull()
        kept = old.where(in_parts).join(attempt.sources, "_source", "left_anti")
        touched = touched.select(*self.key).distinct()
        result = self.rebuild(ns_join(kept.unionByName(new), touched, self.key, "left_semi")).withColumn("_live", F.lit(True))
        # A key whose rows are all gone gets a row that hides its earlier results.
        gone = ns_join(touched, result.select(*self.key).distinct(), self.key, "left_anti").withColumn("_live", F.lit(False))
        attempt.write("result", result.unionByName(gone, allowMissingColumns=True))
        attempt.complete()
        return True

    def read(self) -> DataFrame:
        """The current table.  Stored files never change, so the frame stays valid after later runs."""
        stored = self.store._complete("result")
        newest = stored.groupBy(*self.key).agg(F.max("attempt").alias("_newest"))
        return ns_join(stored, newest, self.key).where("_live AND attempt = _newest").drop("_live", "_newest", "attempt")
