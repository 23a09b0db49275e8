"""Toxic texts, by a weighted lexicon that is matched in one pass and normalised by length.

Texts are folded first: look-alike letters of other scripts, digits and signs that stand for letters, and invisible
characters.  The lexicon holds word beginnings with weights.  A few are given; the others, in whatever language, are
learned from labelled texts: those that toxic texts use far more often than chance allows.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlake.llm.texts import SPACE_BYTES, bytes_except, mix, pieces, shingle_sets, word_hashes

TRAINING_ROWS = 20_000  # the most labelled texts that lexicon and scale are learned from
LEAST_TEXTS = 5  # toxic texts that must use a word beginning before it is learned
EVIDENCE = 18.0  # and how much likelier its uses must be than chance, as a logarithm
LONGEST_BEGINNING = 12
_IN_WORD = bytes_except(SPACE_BYTES)
COUNTED_AT_ONCE = 500_000  # distinct beginnings that a task counts before it hands them on

# Common English insults and their weights; a word that starts with one counts too.
LEXICON = {"idiot": 4.0, "moron": 5.0, "imbecile": 5.0, "stupid": 3.0, "dumbass": 6.0, "asshole": 6.0, "bastard": 5.0, "bitch": 6.0,
           "scum": 5.0, "loser": 3.0, "pathetic": 3.0, "worthless": 3.0, "disgusting": 3.0, "retard": 5.0, "fuck": 6.0}
# Harmless phrases with words that may be in the lexicon.
EXCEPTIONS = ("trash can", "trash cans", "trash bag", "trash bin", "class clown", "clown fish", "idiot proof", "sore loser")

# Letters that look like Latin ones: Cyrillic and Greek, each above the letter it resembles.
_LOOKS = ("авеікмнорстухјѕԁһԛԝαβεικνορτυχ", "abeikmhopctyxjsdhqwabeiknoptux")
# Digits and signs written for letters; l, i, 1, | and ! are one letter, as each is written for the others.
_SIGNS = ("01|!l345$7@89", "oiiiieassta8g")


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {}
    for code in [*range(0x80, 0x2E80), *range(0xFF00, 0xFFF0), *range(0x1D400, 0x1D800)]:
        kind = unicodedata.category(chr(code))
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        if kind in ("Cf", "Mn"):
            table[code] = None if kind == "Cf" else chr(code)
        elif kind[0] in "PSZ":
            table[code] = " "
        elif plain.isascii() and len(plain) == 1:
            table[code] = plain
    table |= {code: " " for code in range(128) if not chr(code).isalnum()}
    table |= {ord(a): b for a, b in zip(*_LOOKS, strict=True)} | {ord(a): b for a, b in zip(*_SIGNS, strict=True)}
    return {code: "i" if letter == "l" else letter for code, letter in table.items()}


_FOLDING = _folding()


def folded_words(text: str | None) -> list[str]:
    """The words of a text as the lexicon sees them; null has none."""
    return (text or "").lower().translate(_FOLDING).split()


def beginnings(words: Iterable[str]) -> set[str]:
    """The first letters of each word, from three on, and the whole word with a space behind it."""
    distinct = set(words)
    return {w[:k] for w in distinct for k in range(3, min(len(w), LONGEST_BEGINNING) + 1)} | {f"{w} " for w in distinct if len(w) > 1}


class Lexicon:
    """Weighted word beginnings and exception phrases in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS):
        self._found = ahocorasick.Automaton()
        # Two spaces part the words, so that neighbours never share one.
        for term, weight in weights.items():
            self._found.add_word(f" {term}", weight)
        for phrase in exceptions:
            self._found.add_word(f" {'  '.join(folded_words(phrase))} ", 0.0)
        self._found.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight of all hits in a hundred words; a short text counts as one of twenty words."""
        words = folded_words(text)
        return 100 * sum(w for _, w in self._found.iter_long(f" {'  '.join(words)} ")) / max(len(words), 20) if words else 0.0


def _without_copies(labelled: DataFrame) -> DataFrame:
    """One text of each group of copies (doc_id, toxic), so that its every word doesn't pass for telling.

    Copies share the least hash of their three-word runs, or that under one of two other orders.  The rows are at most
    those of the training sample, so the driver compares them.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                runs = shingle_sets(*word_hashes(piece.column("text"), _IN_WORD), 3)
                least = [[int(mix(run + np.uint64(k)).min()) >> 1 for k in range(3)] if len(run) else [] for run in runs]
                yield pa.record_batch([piece.column("doc_id"), piece.column("toxic"), pa.array(least, pa.list_(pa.int64()))], names=["doc_id", "toxic", "keys"])

    found = labelled.select("doc_id", F.col("toxic").cast("int"), "text").mapInArrow(keys, "doc_id long, toxic int, keys array<long>")
    seen: set[tuple[int, int]] = set()
    kept = []
    for row in sorted(found.collect(), key=lambda r: r["doc_id"]):
        own = {(k, key) for k, key in enumerate(row["keys"])}
        if own and not own & seen:
            kept.append((row["doc_id"], row["toxic"]))
        seen |= own
    return labelled.sparkSession.createDataFrame(kept, "doc_id long, toxic int")


def _counted(rows: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """In how many of the texts each word beginning occurs; only those of ``wanted`` if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found = beginnings(folded_words(text.as_py()))
                seen.update(found if wanted is None else found & wanted)
                if len(seen) > COUNTED_AT_ONCE and wanted is None:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["term", "texts"])
                    seen.clear()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["term", "texts"])

    return rows.select("text").mapInArrow(count, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))


def _informative(toxic: Counter[str], clean: Counter[str], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Terms that toxic texts use more than chance allows, with the logarithm of how much more.

    Of terms that begin with each other only the most telling is kept, the longer one if they tell the same.
    """
    share = n_toxic / (n_toxic + n_clean)
    gains = []
    for term, used in toxic.items():
        p = used / (used + clean[term])
        gain = used * np.log(p / share) + (clean[term] * np.log((1 - p) / (1 - share)) if p < 1 else 0)
        if p > share and gain > EVIDENCE:
            gains.append((-gain, term.endswith(" "), -len(term), term))
    chosen: dict[str, float] = {}
    covered: set[str] = set()
    for *_, term in sorted(gains):
        before = {term[:k] for k in range(3, len(term) + 1)}
        if term not in covered and not before & chosen.keys():
            chosen[term] = float(np.log((toxic[term] + 0.5) / (n_toxic + 1)) - np.log((clean[term] + 0.5) / (n_clean + 1)))
            covered |= before
    return chosen


def learned_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of the word beginnings that mark the toxic texts among ``labelled`` (text, toxic)."""
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    toxic = {r["term"]: r["texts"] for r in _counted(labelled.filter("toxic = 1")).filter(F.col("texts") >= LEAST_TEXTS).collect()}
    clean = {r["term"]: r["texts"] for r in _counted(labelled.filter("toxic = 0"), frozenset(toxic)).collect()}
    return _informative(Counter(toxic), Counter(clean), sizes[1], sizes[0])


def _scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a density's logarithm into the odds of a toxic text, by logistic regression."""
    if len(np.unique(y)) < 2:
        return 4.0, -4.0
    inputs, fitted = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        slope = inputs.T @ (p - y) + 1e-3 * fitted
        fitted = fitted - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope)
    return (float(fitted[0]), float(fitted[1])) if fitted[0] > 0 else (4.0, -4.0)


def _densities(rows: DataFrame, lexicon: dict[str, float], exceptions: tuple[str, ...]) -> DataFrame:
    """The rows, with the lexicon's density in each text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Lexicon(lexicon, exceptions)
        for batch in batches:
            found = pa.array([matcher.density(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "density"])

    return rows.mapInArrow(measure, rows.withColumn("density", F.lit(0.0)).schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with held_out, score (0 to 1, higher is more toxic) and predicted (1 from 0.5 up).

    Learns from at most ``rows`` rows of ``labels`` (doc_id, toxic), but never from a row whose id is held out: crc32 of
    the id as text is divisible by 5.  Of repeated labels of one id the higher counts.  Without labels of both kinds the
    given lexicon and a fixed scale serve.  Rows without an id or a text are scored like all others.  All columns of
    ``docs`` stay, but for those named like the new ones, which are replaced.
    """
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").filter(~held_out).groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = _without_copies(texts.join(F.broadcast(known), "doc_id"))
    labelled = texts.join(F.broadcast(known), "doc_id").select("text", "toxic")
    lexicon = {term.replace("l", "i"): weight for term, weight in LEXICON.items()} | learned_lexicon(labelled)
    sample = _densities(labelled, lexicon, exceptions).select("density", "toxic").collect()
    x, y = np.array([r["density"] for r in sample]), np.array([r["toxic"] for r in sample])
    slope, offset = _scale(np.log1p(x), y)
    columns = [c for c in docs.columns if c not in ("held_out", "score", "predicted")]
    packed = docs.select("text", F.struct(*[c for c in columns if c != "text"]).alias("row"))
    odds = F.log1p("density") * slope + offset
    scored = _densities(packed, lexicon, exceptions).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns], (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.withColumns({"held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int")})
