"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard verification, connected components.

Two permutations give the whole signature: the first scatters a document's shingles, the second, shifted round by
one more place for each coordinate, ranks them.  Equal bands of coordinates name the candidates, and every link is
confirmed on the full shingle sets.

Documents with equal shingle sets are one node, so copies never meet in pairs.  Inside a bucket each node is first
compared with the bucket's leader only; nodes that are by then in one component need no further comparison, and the
pairs that still cross components are all compared.  So no link that could join two components is left out, while
a large group of copies costs about one comparison a member.

Most pairs that share a bucket are not similar enough.  They are told by parity bits: each bit says whether an odd number
of a set's shingles fall on it, so a shingle that only one set has changes one bit at most, and sets that differ in too
many bits can't be linked.  Only the other pairs are stored and confirmed on whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlake.llm.texts import SPACE_BYTES, bytes_except, mix, pieces, row_key, shingle_sets, stored, word_hashes

BANDS, BAND_ROWS = 32, 5  # misses 3 in a million links of similarity 0.8, fewer above it
PARITY_BITS = 2048
_SKETCH = "doc_id long, n_shingles long, set_key binary, row_key long, bands array<long>"
_IN_WORD = bytes_except(SPACE_BYTES)


def permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash of a set of 64-bit shingle hashes: coordinate k ranks the scattered shingles by the same
    permutation, shifted by k places."""
    scattered = permuted((shingles >> np.uint64(32)).astype(np.uint32))
    out = np.full(size, np.uint32(0xFFFFFFFF))
    shifts = np.arange(1, size + 1, dtype=np.uint32)[:, None]
    for start in range(0, len(scattered), 512):
        np.minimum(out, permuted(scattered[None, start : start + 512] + shifts).min(axis=1), out=out)
    return out


def _band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for piece in pieces(batch, "text"):
        yield piece, list(shingle_sets(*word_hashes(piece.column("text"), _IN_WORD), length))


def _set_key(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sketcher(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, sets in _sets(batch, length):
                keys = [_band_keys(signature(s, BANDS * BAND_ROWS), BANDS) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_key(s) for s in sets], pa.binary()), piece.column("row_key"),
                     pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "row_key", "bands"])
    return run


def _parity(shingles: np.ndarray) -> np.ndarray:
    counts = np.bincount((mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _set_writer(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch, length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.binary()),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array([_parity(s) for s in sets], pa.list_(pa.int64())),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "n", "bits", "shingles"])
    return run


def _possible(similarity: float) -> str:
    """Whether the sets x and y can reach the similarity, by their sizes and parity bits."""
    percent = round(100 * similarity)
    differing = "aggregate(zip_with(x.bits, y.bits, (i, j) -> bit_count(i ^ j)), 0, (sum, k) -> sum + k)"
    return (f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and "
            f"{100 + percent} * {differing} <= {100 - percent} * (x.n + y.n)")


def _possible_stars(stars: DataFrame, outlines: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) that can be linked."""
    side = lambda name, set_name: outlines.select(F.col("node").alias(name), F.struct("n", "bits").alias(set_name))
    return stars.join(side("a", "x"), "a").join(side("b", "y"), "b").filter(_possible(similarity)).select("a", "b")


def linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets reach the similarity, counted in whole percents."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(100 * common >= round(100 * similarity) * union).select("a", "b"))


def _settled(edges: DataFrame) -> bool:
    """Whether each node a of the edges (a, b) has one edge only, to a node that is no a itself."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); the component is its smallest node.

    Alternates two steps until every node hangs on one smallest node: each node hands its larger neighbours, then its
    smaller ones, the smallest node it knows.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(small.filter("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _crossing(members: DataFrame, components: DataFrame, outlines: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes that share a bucket, are in different components and can be linked.

    In each bucket the component with the most members only answers: pairs inside it are settled.  Nodes that share several
    buckets meet in the first of them only.
    """
    named = (members.select("band", F.col("node"))
             .join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    main = (named.groupBy("band", "component").count().groupBy("band")
            .agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("n")).filter("n > 1"))
    named = named.join(main.select("band", F.col("main.component").alias("main")), "band").join(outlines, "node")
    asks, answers = named.filter("component != main").alias("x"), named.alias("y")
    meet = "x.band = y.band and x.component != y.component and (y.component = y.main or x.node < y.node)"
    once = "array_intersect(x.bands, y.bands)[0] = x.band"
    return (asks.join(answers, F.expr(f"{meet} and {_possible(similarity)} and {once}"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))


def _judged(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The rows of ``near_duplicates`` with their row_key."""
    rows = docs.select("doc_id", "text").withColumn("row_key", row_key("doc_id", "text"))
    sketches = rows.select("doc_id", "row_key", "text").mapInArrow(_sketcher(shingle), _SKETCH)
    sketches = stored(sketches.withColumn("row_no", F.monotonically_increasing_id()))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "row_no")  # the least row of a component is kept
    nodes = (sketches.filter("n_shingles > 0").groupBy(F.col("set_key").alias("node"))
             .agg(F.min(F.struct(rank.alias("rank"), "bands")).alias("row")))
    nodes = stored(nodes.select("node", "row.rank", "row.rank.row_key", "row.bands"))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = stored(banded.join(shared.drop("n"), "band"))
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("row_key")
    sets = stored(rows.join(wanted, "row_key", "left_semi").select("text")
                  .mapInArrow(_set_writer(shingle), "node binary, n long, bits array<long>, shingles array<long>").dropDuplicates(["node"]))
    outlines = sets.drop("shingles")

    stars = members.filter("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    near = connected_components(linked(_possible_stars(stars, outlines, similarity), sets, similarity))
    rest = linked(_crossing(members, near, outlines.join(nodes.select("node", "bands"), "node"), similarity), sets, similarity)
    components = connected_components(near.toDF("a", "b").union(rest))

    of_node = nodes.select("node", "rank").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = of_node.groupBy("component").agg(F.min("rank").alias("first"))
    named = stored(of_node.join(first, "component").select(F.col("node").alias("set_key"), "first.doc_id", "first.row_no")
                   .toDF("set_key", "component_id", "kept_no"))
    alone = F.col("n_shingles") == 0
    return (sketches.select("doc_id", "n_shingles", "set_key", "row_key", "row_no").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    (alone | (F.col("row_no") == F.col("kept_no"))).alias("kept"), "row_key"))


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Words are split at white space, A-Z in lower case.  A text of fewer than ``shingle`` words is one shingle; a
    null or empty text has none, is linked with nothing and is kept.  component_id is the smallest doc_id that links lead
    to, and kept marks one row that bears it, also where several do.  A row with a null doc_id takes part in links, and is
    kept only if its component has no doc_id at all.  Further columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    return _judged(docs, shingle, similarity).drop("row_key")


def without_near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the smallest doc_id.

    All columns stay.  Documents without words stay.  Rows that share a doc_id, or have none, are judged each by its own
    text.  Of rows that are equal in doc_id and text, one stays.
    """
    judged = _judged(docs, shingle, similarity).filter("n_shingles > 0").groupBy(F.col("row_key").alias("__key"))
    judged = stored(judged.agg(F.max("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1"))
    keyed = docs.withColumn("__key", row_key("doc_id", "text"))
    left = keyed.join(judged.select("__key"), "__key", "left_anti")
    repeated = judged.filter("kept").select("__key")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, "__key", "left_semi").dropDuplicates(["__key"]))
    return left.select(*docs.columns)
