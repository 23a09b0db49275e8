"""Spelling variants of a corpus's words: words one letter apart, grouped under the most used form.

Each word is a path through a trie of beginnings and, read backwards, through a trie of endings.  A pair of nodes, one
from each, stands for the word with one letter skipped between them, or with none skipped.  Words that meet in a pair
differ by exactly that letter, so equal pairs give all near words and no others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlake.llm.texts import stored

WORDS = re.compile("[a-zÀ-ÿ]+")
COUNTED_AT_ONCE = 300_000  # distinct words that a task counts before it hands them on


def word_counts(docs: DataFrame) -> DataFrame:
    """Uses of each word over all texts: runs of Latin letters, of which only A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(WORDS.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
                    seen.clear()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _node_pairs(words: DataFrame) -> DataFrame:
    """For each word, its pairs of trie nodes with one letter skipped and with none.

    A node's number is a 64-bit hash of its path, so all tasks number the tries alike.  ``skip`` is 0 without a skipped
    letter, 1 if the letter differs from the one before it, and 2 if it repeats that one: skipping any letter of a run
    gives the same word, which must count once.
    """
    length, at = F.length("word"), F.col("at")
    node = lambda start, size: F.xxhash64(F.substring(F.col("word"), start, size))
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    repeats = (at > 0) & (F.substring("word", at + 1, F.lit(1)) == F.substring("word", at, F.lit(1)))
    kinds = F.when(at < length, F.array(F.lit(0), F.when(repeats, 2).otherwise(1))).otherwise(F.array(F.lit(0)))
    both = placed.select("word", "n", "at", F.explode(kinds).alias("skip"))
    return both.select("word", "n", "skip", node(F.lit(1), at).alias("before"), node(at + F.when(F.col("skip") > 0, 2).otherwise(1), length).alias("after"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word (word, n): ``n_near`` words that differ by one inserted, deleted or replaced letter, and the ``best`` of
    them, a struct of its uses (negative) and the word.

    The words that meet in a pair of nodes differ in one letter at one place, so they are no more than the alphabet has.
    """
    member = F.struct((-F.col("n")).alias("uses"), "word", "skip")
    met = _node_pairs(words).groupBy("before", "after").agg(F.collect_list(member).alias("members")).filter(F.size("members") > 1)
    own = F.col("own")
    near = F.filter("members", lambda m: (m["word"] != own["word"]) & (((m["skip"] > 0) & (own["skip"] > 0)) | (m["skip"] + own["skip"] == 1)))
    found = met.select("members", F.explode("members").alias("own")).select(
        own["word"].alias("word"), (-own["uses"]).alias("n"), F.transform(near, lambda m: F.struct(m["uses"].alias("uses"), m["word"].alias("word"))).alias("near"))
    counted = found.select("word", "n", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("best"))
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(counted.schema["best"].dataType).alias("best"))
    return counted.unionByName(none).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(links: DataFrame) -> DataFrame:
    """The last form that each word of ``links`` (word, form) leads to, doubling the steps taken in each round."""
    reach = stored(links.select("word", F.col("form").alias("root")))
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reach.join(onward, "root", "left").select("word", "root", "next"))
        if further.filter("next IS NOT NULL").isEmpty():
            return reach
        reach = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 5, least_uses: int = 3) -> DataFrame:
    """Each word of at least ``shortest`` letters and ``least_uses`` uses in ``docs`` (text, ...), with its form.

    A word's ``form`` is its near word of most uses, ties going to the first in code-point order, if that has at least
    twice the word's own uses; ``root`` is where following forms ends, the word itself if it has none.  Null and empty
    texts hold no words; repeated rows count each time; an empty table gives no rows.
    """
    words = stored(word_counts(docs).filter((F.length("word") >= shortest) & (F.col("n") >= least_uses)))
    takes = -F.col("best.uses") >= 2 * F.col("n")
    judged = stored(near_words(words).select(
        "word", F.when(takes, F.col("best.word")).alias("form"), "n", "n_near", F.when(takes, -F.col("best.uses")).alias("form_n")))
    rooted = judged.join(_roots(judged.filter("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
