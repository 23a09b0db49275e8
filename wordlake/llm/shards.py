"""Dealing documents out to shards of bounded size by extendible hashing.

A shard is a prefix of the documents' hashes.  One that exceeds the limit is split on the next bit, the others stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlake.llm.texts import row_key, stored

SHARD_BYTES = 64 << 20
_SPARE_BITS = 4


def _prefix(hashed: Column | str, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def _split(parts: DataFrame, first: int, last: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """(key, depth, shard, shard_bytes) of the parts (key, bytes) whose shard fits at a depth from first to last, and
    the parts whose shard is too large even then."""
    done = []
    for depth in range(first, last + 1):
        sizes = parts.groupBy(_prefix("key", depth).alias("shard")).agg(F.sum("bytes").alias("shard_bytes"))
        named = parts.withColumn("shard", _prefix("key", depth)).join(sizes, "shard").withColumn("depth", F.lit(depth))
        named = stored(named)
        done.append(named.filter(F.col("shard_bytes") <= limit).select("key", "depth", "shard", "shard_bytes"))
        parts = named.filter(F.col("shard_bytes") > limit).select("key", "bytes")
        if parts.isEmpty():
            break
    return reduce(DataFrame.union, done), parts


def shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard, shard_bytes) for each row of ``docs`` (doc_id, text).

    shard is the shared prefix of the hashes in bits, empty if one shard holds all.  No shard has more than ``limit``
    bytes of text in UTF-8, but for one that holds a single larger text, or equal rows, which no hash can part.  A null
    text has no bytes.  Further columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       row_key("doc_id", "text").alias("hash"))
    rows = stored(rows)
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = (total // limit).bit_length() + _SPARE_BITS
    cell = F.shiftleft(_prefix("hash", bits), 64 - bits)
    cells = rows.groupBy(cell.alias("key")).agg(F.sum("n_bytes").alias("bytes"))
    coarse, large = _split(cells, 0, bits, limit)

    inside = rows.withColumn("key", cell).join(large.select("key"), "key", "left_semi")
    single = inside.groupBy("hash").agg(F.sum("n_bytes").alias("bytes"))
    alone = single.filter(F.col("bytes") > limit).select(
        F.col("hash").alias("key"), F.lit(64).alias("depth"), F.col("hash").alias("shard"), F.col("bytes").alias("shard_bytes"))
    fine, _ = _split(single.filter(F.col("bytes") <= limit).withColumnRenamed("hash", "key"), bits, 64, limit)

    bits_of = F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(shard), 64, '0'), depth)"))
    final = lambda found, key: found.select(F.col("key").alias(key), F.struct(bits_of.alias("shard"), "shard_bytes").alias(f"of_{key}"))
    placed = rows.withColumn("cell", cell).join(final(coarse, "cell"), "cell", "left").join(final(fine.union(alone), "hash"), "hash", "left")
    return placed.withColumn("of", F.coalesce("of_cell", "of_hash")).select("doc_id", "n_bytes", "of.shard", "of.shard_bytes")
