"""Versions of the base table: expiry and merging of small files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.plans.versions import compact_base_table, expire_table_versions
from wordlake.sinks.versions import RemovedVersionError, VersionedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("code", T.StringType()), T.StructField("day", T.StringType())])


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, "day", ["code"])


def rows(spark, start, end):
    days = F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 3).cast("string"))
    return spark.range(start, end).select("id", (F.col("id") % 5).cast("string").alias("code"), days.alias("day"), F.floor(F.col("id") / 10).alias("load"))


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_versions_expire_but_those_in_use(spark, table):
    assert table.read().count() == 0 and table.expire(2) == []
    assert table.append(rows(spark, 0, 40), "load", [0, 1, 2, 3, 4]) == [1, 2, 3, 4, 5]
    second = table.read(2)
    assert table.expire(2, in_use=(1,)) == [] and table.versions() == [1, 4, 5]
    assert ids(table.read(1)) == list(range(10)) and ids(table.read(5)) == list(range(40)) == ids(table.read(4))
    assert ids(second) == list(range(20))
    with pytest.raises(RemovedVersionError):
        table.read(2)
    table.expire(2, in_use=(1,))
    assert table.versions() == [1, 4, 5]
    table.expire(0)
    assert table.versions() == [5]


def test_what_is_stored_per_version_does_not_grow_with_earlier_loads(spark, table, tmp_path):
    table.append(rows(spark, 0, 400), "load", list(range(40)))
    sizes = [f.stat().st_size for f in (tmp_path / "versions").iterdir() if not f.name.startswith(".")]
    assert len(sizes) == 40 and max(sizes) - min(sizes) <= 1
    assert ids(table.read(7)) == list(range(70)) and ids(table.read()) == list(range(400))


def test_merging_changes_no_row_and_frees_files(spark, table, tmp_path):
    table.append(rows(spark, 0, 40), "load")
    version, before = table.versions()[-1], Counter(tuple(r) for r in table.read().collect())
    assert table.compact(1 << 20) == version + 1
    assert Counter(tuple(r) for r in table.read().collect()) == before
    assert {r["count"] for r in table.files().groupBy("day").count().collect()} == {1}
    assert Counter(tuple(r) for r in table.read(version).collect()) == before
    assert table.compact(1 << 20) is None
    # Files of the merged loads go only once no version needs them, and only those that this object wrote.
    owner = VersionedTable(spark, str(tmp_path), SCHEMA, "day", ["code"])
    unneeded = table.expire(1)
    assert len(unneeded) == 12 and not any((tmp_path / "data" / folder).exists() for folder in unneeded)
    assert Counter(tuple(r) for r in owner.read().collect()) == before
    owner.append(rows(spark, 40, 50), "load")
    owner.compact(1 << 20)
    left = owner.expire(1)
    assert {(tmp_path / "data" / folder).exists() for folder in left} == {True, False}


def test_a_large_partition_keeps_several_files(spark, table):
    table.append(rows(spark, 0, 3000).withColumn("day", F.lit("1")).withColumn("load", F.col("id") % 4), "load")
    size = table.files().agg(F.sum("size")).first()[0]
    table.compact(size // 3)
    files = [r["size"] for r in table.files().collect()]
    assert 2 <= len(files) <= 4 and sum(f < size // 6 for f in files) <= 1


def test_checked_deliveries_by_date_and_by_file(spark, tiny, tmp_path):
    uploads = spark.read.parquet(f"{tiny}/checked_uploads.parquet")
    data = uploads.where("record_no <> 1 AND trim(record) <> ''").count()
    versions = expire_table_versions(spark, tiny, warehouse=str(tmp_path)).orderBy("version_no").collect()
    assert versions[-1]["row_count"] == data
    assert [r["removed"] for r in versions] == [1 < r["version_no"] < len(versions) - 1 for r in versions]
    merged = compact_base_table(spark, tiny, warehouse=str(tmp_path / "merged")).collect()
    assert sum(r["row_count"] for r in merged) == data and all(r["files_after"] == 1 <= r["files_before"] for r in merged)
