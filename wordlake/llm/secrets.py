"""Credentials in texts, found through a trigram index.

Each rule's pattern yields the strings that every match must hold, and these the trigrams to look up.  Only texts that
the postings leave as candidates are searched for the pattern.  A rule without such strings searches every text.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlake.llm.spans import NO_SPANS, in_order, matches
from wordlake.llm.texts import row_key

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind and pattern of each secret, in the order in which spans that start together are listed.
RULES = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    "web_token": r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
    "repository": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "chat": r"xox[abprs]-[A-Za-z0-9-]{10,}",
}
_MOST = 64  # alternatives of a string before it is cut


def _strings(parsed) -> list[set[str]]:
    """Sets of strings, of each of which every match of the parsed pattern holds at least one."""
    clauses, open_strings = [], {""}

    def exact(kind: str, value) -> set[str] | None:
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind == "SUBPATTERN":
            return whole(value[3])
        if kind == "BRANCH":
            parts = [whole(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if kind == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = whole(value[2])
            return inner and inner | {""}
        return None

    def whole(items) -> set[str] | None:
        out = {""}
        for kind, value in items:
            more = exact(str(kind), value)
            if more is None or len(out) * len(more) > _MOST:
                return None
            out = {a + b for a, b in product(out, more)}
        return out

    for kind, value in parsed:
        more = exact(str(kind), value)
        if more is None or len(open_strings) * len(more) > _MOST:
            clauses.append(open_strings)
            open_strings = more or {""}
        else:
            open_strings = {a + b for a, b in product(open_strings, more)}
    return [c for c in [*clauses, open_strings] if min(map(len, c)) >= 3]


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """All of: any of: all of these trigrams, in lower case.  Empty if the pattern requires none."""
    grams = lambda s: sorted({s[k : k + 3] for k in range(len(s) - 2)})
    return [sorted(map(grams, clause)) for clause in _strings(re._parser.parse(pattern))]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, row_key) of the given trigrams in ``docs`` (doc_id, text), in any case."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    lowered = docs.select(row_key("doc_id", "text").alias("row_key"), F.lower("text").alias("lowered"))
    return lowered.select(F.explode(held).alias("trigram"), "row_key")


def _met(query: list[list[list[str]]]) -> Column:
    every = lambda parts: reduce(lambda a, b: a & b, parts)
    any_of = lambda parts: reduce(lambda a, b: a | b, parts)
    return every([any_of([every([F.array_contains("held", t) for t in grams]) for grams in clause]) for clause in query])


def find_secrets(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text): kind, start, end (exclusive) and value of each secret.

    Matches of one rule don't overlap; those of different rules may.  An assignment counts if its value has eight
    characters or more.  A null or empty text has no spans.  Repeated rows give repeated results, and further columns
    are ignored.
    """
    queries = {kind: trigram_query(pattern) for kind, pattern in rules.items()}
    trigrams = sorted({t for q in queries.values() for clause in q for grams in clause for t in grams})
    held = trigram_index(docs, trigrams).groupBy("row_key").agg(F.collect_set("trigram").alias("held"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), row_key("doc_id", "text").alias("row_key"))
    texts = texts.join(held, "row_key", "left")
    found = []
    for rank, (kind, pattern) in enumerate(rules.items()):
        spans = matches(F.col("text"), kind, rank, pattern)
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], pattern, 2)) >= 8)
        found.append(F.when(_met(queries[kind]), spans).otherwise(F.expr(NO_SPANS)) if queries[kind] else spans)
    return texts.select("doc_id", in_order(found).alias("spans"))
