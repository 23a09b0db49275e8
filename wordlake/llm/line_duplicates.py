"""Lines that repeat an earlier line or nearly so: an exact set-similarity join over the whole corpus.

The words of a line are put in order of rarity.  Two lines can only be similar enough if they share one of their first
few words, and if their lengths and the places of that word allow enough words in common.  They must also agree in most
of 128 bits, each of which tells whether an odd number of the line's words fall on it: a differing word changes one bit at
most.  The few pairs left are confirmed on all words.

Equal word sets are one node of the join, and sets too small to resemble another one stay out of it.  Each node is first
compared with the earliest node of its word; the later ones that match are settled and ask no further, so many variants
of one line don't meet in pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlake.llm.texts import SPACE_BYTES, bytes_except, hashes_between, mix, pieces, row_key, text_bytes, word_bounds
from wordlake.session import checkpoint_root

COUNTER_BITS = 16
PLACE = ["doc_id", "row_key", "line_no"]
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters: these scripts put no spaces between words.
# The first character of each range, and the one after its last.
UNSPACED = np.array([0xE00, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000])
_IN_WORD = bytes_except(SPACE_BYTES)
_Batches = Iterator[pa.RecordBatch]


def _saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the session's shared folder, so that joins know its size."""
    path = f"{checkpoint_root(df.sparkSession)}/lines-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; in scripts without spaces, each character together with the next is a word."""
    at = np.flatnonzero(data >= 0xE0)  # characters of three or four bytes
    lead, *rest = (data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 63 for k in range(4))
    point = ((lead & 15) << 12) | (rest[0] << 6) | rest[1]
    long = data[at] >= 0xF0
    point = np.where(long, ((lead & 7) << 18) | (rest[0] << 12) | (rest[1] << 6) | rest[2], point)
    unspaced = np.searchsorted(UNSPACED, point, "right") % 2 == 1
    if not unspaced.any():
        return word_bounds(data, begins, _IN_WORD)
    starts, size = at[unspaced], np.where(long, 4, 3)[unspaced]
    ends, row = starts + size, np.searchsorted(begins, starts, "right")
    spaced = data.copy()
    for k in range(4):
        spaced[starts[size > k] + k] = 32
    joined = np.flatnonzero((ends[:-1] == starts[1:]) & (row[:-1] == row[1:]))
    pairs = ends.copy()
    pairs[joined] = ends[joined + 1]
    words = word_bounds(spaced, begins, _IN_WORD)
    return np.append(words[0], starts), np.append(words[1], pairs)


def _with_keys(texts: DataFrame, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """The texts whose row_key is among the wanted ones, found by sending the keys to all tasks instead of moving texts."""
    return texts.join(F.broadcast(wanted.select("row_key")), "row_key", how)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_words(batches: _Batches) -> _Batches:
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, begins = text_bytes(piece.column("text"))
            counts += np.bincount(_counter(hashes_between(data, *_words(data, begins), False)), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def _rarity(texts: DataFrame) -> np.ndarray:
    """For each counter that words are hashed to, twice the logarithm of its number of uses in all texts."""
    counted = texts.select("text").mapInArrow(_count_words, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    ranks = np.zeros(1 << COUNTER_BITS, np.uint64)
    for counter, n in counted.collect():
        ranks[counter] = 2 * n.bit_length()
    return ranks


def _line_sets(piece: pa.RecordBatch, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and line number of each line with a word, where its words begin, and the codes of its distinct words.

    A word's code is its rarity, then 56 bits of its hash; the codes of a line are sorted.
    """
    data, begins = text_bytes(piece.column("text"))
    starts, ends = _words(data, begins)
    hashes = hashes_between(data, starts, ends, False)
    codes = (ranks[_counter(hashes)] << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(begins, starts, "right") - 1
    line = np.searchsorted(breaks, starts)
    order = np.lexsort((codes, row + line))
    codes, row, line = codes[order], row[order], line[order]
    at = row + line  # grows from line to line
    distinct = np.ones(len(codes), bool)
    distinct[1:] = (at[1:] != at[:-1]) | (codes[1:] != codes[:-1])
    codes, row, line, at = codes[distinct], row[distinct], line[distinct], at[distinct]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    row, line = row[first], line[first]
    return row, line - np.searchsorted(breaks, begins[row]), np.append(first, len(codes)), codes


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(values))


def _sketcher(ranks: np.ndarray, percent: int) -> Callable[[_Batches], _Batches]:
    """For each line: its place, a 128-bit key of its word set, the set's size, parity bits and first few words."""
    def run(batches: _Batches) -> _Batches:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            row, line_no, begins, codes = _line_sets(piece, ranks)
            if not len(row):
                continue
            first, n = begins[:-1], np.diff(begins)
            spread = mix(codes)
            bit, upper = np.uint64(1) << (spread & np.uint64(63)), (spread & np.uint64(64)) > 0
            keys = [np.add.reduceat(k, first) for k in (spread, mix(spread + np.uint64(1)))]
            bits = [np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), first) for half in (upper, ~upper)]
            # Smaller sets only match equal ones.
            size = np.where(100 * n >= percent * (n + 1), n - (percent * n + 99) // 100 + 1, 0)
            near = np.arange(len(codes)) - np.repeat(first, n) < np.repeat(size, n)
            yield pa.RecordBatch.from_arrays(
                [*[piece.column(c).take(pa.array(row)) for c in ("doc_id", "row_key")], pa.array(line_no.astype(np.int32)),
                 *[pa.array(x.view(np.int64)) for x in (*keys, *bits)], pa.array(n.astype(np.int32)),
                 _lists(codes[near].astype(np.uint32).view(np.int32), np.append(0, np.cumsum(size)))],
                names=[*PLACE, "key_a", "key_b", "bits_a", "bits_b", "n", "prefix"])
    return run


def _set_writer(ranks: np.ndarray) -> Callable[[_Batches], _Batches]:
    """The word sets of the lines that column ``asked`` names."""
    def run(batches: _Batches) -> _Batches:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            row, line_no, begins, codes = _line_sets(piece, ranks)
            asked = piece.column("asked")
            wanted = (np.asarray(pc.list_parent_indices(asked), np.int64) << 32) | np.asarray(pc.list_flatten(asked), np.int64)
            chosen, n = np.isin((row << 32) | line_no, wanted), np.diff(begins)
            codes, row, line_no = codes[np.repeat(chosen, n)], row[chosen], line_no[chosen]
            yield pa.RecordBatch.from_arrays(
                [piece.column("row_key").take(pa.array(row)), pa.array(line_no.astype(np.int32)), _lists(codes.view(np.int64), np.append(0, np.cumsum(n[chosen])))],
                names=["row_key", "line_no", "codes"])
    return run


def _possible(percent: int) -> str:
    """Whether the nodes x and y, which share a word of their prefixes, can be similar enough; x is the later one.

    Their sets differ, so sets of one size have a word each that the other lacks.
    """
    return (f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and "
            f"{100 + percent} * (bit_count(x.bits_a ^ y.bits_a) + bit_count(x.bits_b ^ y.bits_b)) <= {100 - percent} * (x.n + y.n) and "
            f"(x.n != y.n or 100 * (x.n - 1) >= {percent} * (x.n + 1)) and "
            f"{100 + percent} * (1 + least(x.n - x.pos - 1, y.n - y.pos - 1) + least(x.pos, y.pos)) >= {percent} * (x.n + y.n) and "
            f"y.place < x.place")


def _matched(pairs: DataFrame, texts: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """Places x of the pairs (x, y) whose whole word sets are similar enough."""
    pairs = _saved(pairs.distinct())
    asked = pairs.select("x.*").union(pairs.select("y.*")).groupBy("row_key").agg(F.collect_set("line_no").alias("asked"))
    sets = _with_keys(texts, asked := _saved(asked)).join(asked, "row_key").select("row_key", "asked", "text")
    sets = _saved(sets.mapInArrow(_set_writer(ranks), "row_key long, line_no int, codes array<long>"))
    side = lambda name: sets.select(F.struct("row_key", "line_no").alias(f"at_{name}"), F.col("codes").alias(f"codes_{name}"))
    at = lambda name: F.struct(f"{name}.row_key", f"{name}.line_no").alias(f"at_{name}")
    common = F.size(F.array_intersect("codes_x", "codes_y"))
    union = F.size("codes_x") + F.size("codes_y") - common
    pairs = pairs.select("x", at("x"), at("y")).join(side("x"), "at_x").join(side("y"), "at_y")
    return pairs.filter(100 * common >= percent * union).select("x.*").distinct()


def duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, row_key, line_no) of each line whose words match those of an earlier line of ``docs`` (doc_id, text).

    Lines match if the distinct words they share are ``percent`` of all their distinct words or more, in any order and
    case.  Earlier means a smaller doc_id (null first), then a smaller line number.  Lines without a word never match.
    Where a script has no spaces, two neighbouring characters count as a word.  Rows that are equal in doc_id and text
    are treated as one.
    """
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.lower("text").alias("text"))
    ranks = _rarity(texts)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, line_no int, key_a long, key_b long, bits_a long, bits_b long, n int, prefix array<int>"
    lines = _saved(texts.mapInArrow(_sketcher(ranks, percent), schema))
    place = F.struct(*PLACE)
    nodes = lines.groupBy("key_a", "key_b").agg(F.min(F.struct(*PLACE, "n", "bits_a", "bits_b", "prefix")).alias("node"))
    members = nodes.select("node.*").select(*PLACE, "n", "bits_a", "bits_b", F.posexplode("prefix").alias("pos", "word"))
    members = members.repartition("word").sortWithinPartitions("word").persist(StorageLevel.MEMORY_AND_DISK)
    side = members.select("word", place.alias("place"), "n", "pos", "bits_a", "bits_b")

    leaders = side.groupBy("word").agg(F.min(F.struct("place", "n", "pos", "bits_a", "bits_b")).alias("y"), F.count("*").alias("uses"))
    stars = side.alias("x").join(leaders.filter("uses > 1").select("word", "y"), "word").filter(_possible(percent))
    settled = _saved(_matched(stars.select(F.col("x.place").alias("x"), F.col("y.place").alias("y")), texts, ranks, percent))

    node = F.xxhash64("row_key", "line_no").alias("node")  # a short name, so that the settled ones can be sent to all tasks
    asking = side.withColumn("node", F.xxhash64("place.row_key", "place.line_no"))
    asking = asking.join(F.broadcast(settled.select(node)), "node", "left_anti").alias("x")
    rest = asking.join(side.alias("y"), F.expr(f"x.word = y.word and {_possible(percent)}"))
    later = settled.union(_matched(rest.select(F.col("x.place").alias("x"), F.col("y.place").alias("y")), texts, ranks, percent))
    later = _saved(later)
    members.unpersist()

    equal = lines.groupBy("key_a", "key_b").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    copies = lines.select("key_a", "key_b", *PLACE).join(_saved(equal.drop("last")), ["key_a", "key_b"]).filter(place != F.col("first"))
    return later.union(copies.select(*PLACE)).distinct()


def without_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``duplicate_lines`` finds.  A document that loses all its words goes.

    All columns stay as they are but text.  Documents that had no words before stay, and so do null texts.
    """
    removed = _saved(duplicate_lines(docs, percent).groupBy("row_key").agg(F.collect_set("line_no").alias("removed")))
    keyed = docs.select(row_key("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("doc"))
    whole = _with_keys(keyed, removed, "left_anti").select("doc.*")
    left = F.transform(F.array(F.split("doc.text", "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"), lambda i: F.get(lines, i)), "\n"))[0]
    cut = _with_keys(keyed, removed).join(removed, "row_key").select("doc.*", left.alias("__left")).withColumn("text", F.col("__left"))
    return whole.unionByName(cut.filter(F.col("text").rlike("[^ \\t-\\r]")).select(*docs.columns))
