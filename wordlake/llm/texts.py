"""Hashing the words of many texts at once, and the row helpers that the corpus operators share.

The hashing functions run inside tasks on Arrow batches.  A text column is taken as one run of bytes, so a batch
costs a few numpy passes whatever the number of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.session import checkpoint_root

SPACE_BYTES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content.  Rows with a null or repeated id still get keys of their own."""
    return F.xxhash64(*[F.col(c) for c in columns])


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so a lost executor costs nothing
    upstream.  Spark deletes the files when the result is no longer referenced, if the session says so."""
    spark: SparkSession = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def bytes_except(excluded: bytes) -> np.ndarray:
    """Lookup table over byte values: True for those that are part of a word."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts hold about ``limit`` bytes, and one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_LETTERS = {False: _letters(False), True: _letters(True)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (with the end of the last); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def word_bounds(data: np.ndarray, begins: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word of every text starts and ends.  A word is a longest run of bytes that ``in_word`` marks."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = begins[:-1][begins[:-1] < begins[-1]]
    first[edges] = inside[edges]
    edges = begins[1:][begins[1:] > 0] - 1
    last[edges] = inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashes_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash of each stretch of bytes; ``lower`` folds A-Z first."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[lower][data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array, in_word: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and each text's first word (with the count of all at the end)."""
    data, begins = text_bytes(texts)
    starts, ends = word_bounds(data, begins, in_word)
    return hashes_between(data, starts, ends, lower), np.searchsorted(starts, begins)


def shingle_sets(words: np.ndarray, begins: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text, its distinct runs of ``length`` words as sorted hashes; a shorter text is one run."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    runs = words.copy()
    for k in range(1, length):
        runs[: len(words) - k] = mix(runs[: len(words) - k] * factor + words[k:]) if len(words) > k else 0
    for start, end in zip(begins[:-1], begins[1:], strict=True):
        if end - start >= length:
            yield np.unique(runs[start : end - length + 1])
        elif end > start:
            short = words[start : start + 1]
            for k in range(start + 1, end):
                short = mix(short * factor + words[k : k + 1])
            yield short.copy()
        else:
            yield words[:0]
