"""Benchmark passages in training texts, found through an FM-index of each shard of the texts.

A shard is about a megabyte of texts inside a task.  All benchmark windows are searched in it at once: backwards, word
by word, through the ranks of a wavelet matrix.  Sampled suffix positions then tell where they occur.  Only stretches
whose neighbouring words are neighbours in the benchmark too are indexed, as no other can hold a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.llm.texts import bytes_except, hashes_between, pieces, text_bytes, word_bounds

WINDOW = 10
BLOCK_BYTES = 32 << 20  # benchmark text that is sent to the tasks at a time
_IN_WORD = bytes_except(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_FOUND = (("__n_words", T.LongType()), ("__hit", T.ArrayType(T.IntegerType())), ("__items", T.ArrayType(T.StringType())))


class PhraseIndex:
    """FM-index of a sequence of symbols from 1 up, in which 0 ends each stretch (the last one too)."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        n, ends = len(symbols), symbols == 0
        rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() + symbols.astype(np.int64))
        step = 0
        while True:
            after = np.full(n, -1)
            after[: n - step] = rank[step:]
            key = rank * (2 * n + int(symbols.max()) + 2) + after + 1 if step else rank
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[order[-1]] == n - 1:
                break
            step = max(1, 2 * step)
        self.size = n
        self.before = symbols[order - 1]
        self.first = np.searchsorted(symbols[order], np.arange(int(symbols.max()) + 2))
        sampled = (order % sample == 0) | (self.before == 0)
        self.place = np.where(sampled, order, -1)
        self.levels, rest = [], self.before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (rest >> bit) & 1
            self.levels.append((bit, n - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows above ``row`` that ``symbol`` precedes end up, when it is put before them."""
        low, high = np.zeros_like(row), row
        for bit, zeros, ones in self.levels:
            up = (symbol >> bit) & 1 == 1
            low, high = (np.where(up, zeros + ones[x], x - ones[x]) for x in (low, high))
        return self.first[symbol] + high - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, start) of every occurrence.  Phrases are rows of symbols, with zeros in front."""
        live = np.arange(len(phrases))
        top, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            now = live[column[live] > 0]
            top[now], end[now] = self.back(column[now], top[now]), self.back(column[now], end[now])
            live = live[end[live] > top[live]]
        counts = np.zeros(len(phrases), np.int64)
        counts[live] = end[live] - top[live]
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + top[phrase]
        start, steps = self.place[row], 0
        lost = np.flatnonzero(start < 0)
        while len(lost):
            steps += 1
            row[lost] = self.back(self.before[row[lost]], row[lost])
            start[lost] = np.where(self.place[row[lost]] < 0, -1, self.place[row[lost]] + steps)
            lost = lost[start[lost] < 0]
        return phrase, start


class Phrases:
    """The windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[str], texts: list[str | None], window: int):
        data, begins = text_bytes(pa.array(texts, pa.string()))
        starts, ends = word_bounds(data, begins, _IN_WORD)
        words, first = hashes_between(data, starts, ends), np.searchsorted(starts, begins)
        self.items, self.words = np.array(items, object), np.unique(words)
        numbers = np.searchsorted(self.words, words) + 1
        sizes = np.diff(first)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        item = np.repeat(np.arange(len(sizes)), counts)
        start = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][item]
        length = np.minimum(sizes[item], window)
        at = start[:, None] + length[:, None] - window + np.arange(window)
        rows = np.where(at >= start[:, None], numbers[np.maximum(at, 0)] if len(numbers) else 0, 0)
        self.rows, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, item)
        self.lengths = (self.rows > 0).sum(axis=1)
        owner = np.unique(np.stack([which.ravel(), item], 1), axis=0)
        self.owner, self.owned = owner[:, 1], np.searchsorted(owner[:, 0], np.arange(len(self.rows) + 1))
        both = (rows[:, :-1] > 0) & (rows[:, 1:] > 0)
        self.pairs = np.unique(self.pair(rows[:, :-1][both], rows[:, 1:][both]))

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.int64) * (len(self.words) + 1) + b

    def search(self, words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window number, first word) of every occurrence in the words of some texts."""
        nothing = np.empty(0, np.int64)
        if not len(self.rows) or not len(words):
            return nothing, nothing
        near = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        number = np.where(self.words[near] == words, near + 1, 0)
        joined = (text_of[1:] == text_of[:-1]) & (number[1:] > 0) & (number[:-1] > 0)
        joined[joined] = np.isin(self.pair(number[:-1][joined], number[1:][joined]), self.pairs)
        run = np.concatenate([[0], np.cumsum(~joined)])
        wanted = (np.bincount(run)[run] >= self.lengths.min()) & (number > 0)
        place = np.flatnonzero(wanted)
        if not len(place):
            return nothing, nothing
        at = np.arange(len(place)) + np.concatenate([[0], np.cumsum(np.diff(run[place]) > 0)])
        symbols, places = np.zeros(at[-1] + 2, np.int64), np.zeros(at[-1] + 2, np.int64)
        known, symbols[at] = np.unique(number[place], return_inverse=True)
        symbols[at] += 1
        places[at] = place
        here = np.zeros(len(self.words) + 1, np.int64)
        here[known] = np.arange(1, len(known) + 1)
        possible = np.flatnonzero(((here[self.rows] > 0) | (self.rows == 0)).all(axis=1))
        phrase, start = PhraseIndex(symbols).find(here[self.rows[possible]])
        return possible[phrase], places[start]


def _searcher(sent, earlier: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: Phrases = sent.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, begins = text_bytes(piece.column("text"))
                starts, ends = word_bounds(data, begins, _IN_WORD)
                first = np.searchsorted(starts, begins)
                text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                window, start = phrases.search(hashes_between(data, starts, ends), text_of)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + phrases.lengths[window], -1)
                hit = np.cumsum(change)[:-1] > 0
                found: dict[int, set] = {}
                for text, w in np.unique(np.stack([text_of[start], window], 1), axis=0):
                    found.setdefault(text, set()).update(phrases.owner[phrases.owned[w] : phrases.owned[w + 1]])
                hits = [np.flatnonzero(hit[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                items = [[phrases.items[i] for i in found.get(k, ())] for k in range(len(hits))]
                columns = dict(zip(piece.schema.names, piece.columns, strict=True))
                if earlier:
                    hits = [np.union1d(a, b).astype(int) for a, b in zip(hits, columns["__hit"].to_pylist(), strict=True)]
                    items = [a + b for a, b in zip(items, columns["__items"].to_pylist(), strict=True)]
                columns |= {"__n_words": pa.array(np.diff(first), pa.int64()), "__hit": pa.array(hits, pa.list_(pa.int32())),
                            "__items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def _searched(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``docs`` with the number of words, the numbers of the hit ones, and the items found.

    The benchmark is sent out in blocks of about BLOCK_BYTES; the texts pass by one block after another.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    schema = T.StructType(docs.schema.fields + [T.StructField(*field) for field in _FOUND])
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).filter("item_id is not null").collect()
        sent = spark.sparkContext.broadcast(Phrases([r[0] for r in rows], [r[1] for r in rows], window))
        docs = docs.mapInArrow(_searcher(sent, k > 0), schema)
    return docs


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    Words are runs of letters and digits, A-Z in lower case.  A word is hit if it lies in an occurrence of ``window``
    consecutive words of an item of ``benchmark`` (item_id, text), or of the whole item if that is shorter.  Null texts
    have no words, items without an id are left out, and an empty benchmark hits nothing.  Further columns are ignored.
    """
    found = _searched(docs.select("doc_id", "text"), benchmark, window)
    items = F.array_sort(F.array_distinct("__items"))
    n_hit = F.size("__hit").cast("long")
    return found.select(
        "doc_id", F.col("__n_words").alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for k, hit in enumerate(batch.column("__hit").to_pylist()):
            if hit:
                data, begins = text_bytes(pa.array([texts[k]], pa.string()))
                starts, ends = word_bounds(data, begins, _IN_WORD)
                breaks = np.flatnonzero(np.diff(hit) > 1)
                first, last = np.array(hit)[np.r_[0, breaks + 1]], np.array(hit)[np.r_[breaks, len(hit) - 1]]
                edges = [0, *np.stack([starts[first], ends[last]], 1).ravel(), len(data)]
                texts[k] = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if not n.startswith("__")}
        columns["text"] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every hit stretch of words cut out of the texts.  All rows and columns stay."""
    return _searched(docs, benchmark, window).mapInArrow(_cut, docs.schema)
