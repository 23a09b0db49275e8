"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by pattern.  A term discloses a value if, by the counts of the whole corpus, it leaves at
most one bit of information about the value open: then whoever reads the term learns the value.  Every use of such a term is
marked, in all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlake.llm.spans import in_order, matches
from wordlake.llm.texts import row_key, stored

_MAIL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Kind and pattern of each value, in the order in which spans that start together are listed.
PATTERNS = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LETTER = r"[\p{L}\p{M}]"
EVIDENCE = 4  # bits; see disclosing_terms
MOST_BROADCAST = 500_000  # terms that are sent to all tasks; more are joined by a shuffle


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(span["kind"] == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(10, 15)).otherwise(True))


def _words(text: Column) -> Column:
    """The distinct words of a text as they are written, without those inside addresses."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_remove(F.array_distinct(F.split(outside, r"[^\p{L}\p{M}]+")), "")


def _terms(texts: DataFrame) -> DataFrame:
    """(row_key, term) for each row of ``texts`` and each of its distinct words in lower case."""
    return texts.select("row_key", F.explode(F.array_distinct(F.transform(_words(F.col("text")), F.lower))).alias("term"))


def disclosing_terms(texts: DataFrame, holders: DataFrame) -> DataFrame:
    """(term, elsewhere) of each term that discloses a value of ``holders``, the texts with values (row_key, text, values).

    Over whole texts, a term's pointwise mutual information with the value must reach all but one bit of the value's own
    information, and half of it at least.  A term's rarity in bits and its uses with the value are the evidence that this is
    no chance: in a handful of texts any word looks rare.  ``elsewhere`` tells whether texts without values use it too.
    """
    rows = holders.select("row_key", F.explode("values").alias("value")).groupBy("row_key", "value").count()
    # Values of the same texts get the same verdicts, so they are weighed as one.
    mark = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "row_key"))
    groups = rows.groupBy("value").agg(F.struct(mark(0).alias("a"), mark(1).alias("b"), F.sum("count").alias("n")).alias("group"))
    groups = rows.join(groups, "value").select("row_key", "group").distinct()
    words = _terms(holders)
    together = words.join(groups, "row_key").groupBy("group", "term").agg(F.count("*").alias("together"))
    within = words.groupBy("term").agg(F.count("*").alias("within"))
    uses = _terms(texts).groupBy("term").agg(F.count("*").alias("uses"))

    total = F.lit(texts.count())
    known, chance = F.col("together") / F.col("uses"), F.col("group.n") / total
    told = (known >= F.greatest(F.lit(0.5), F.sqrt(chance))) & (known > chance) & (F.col("together") + F.log2(total / F.col("uses")) >= EVIDENCE)
    counted = within.join(uses, "term").select("term", "uses", (F.col("uses") > F.col("within")).alias("elsewhere"))
    return together.join(counted, "term").filter(told).select("term", "elsewhere").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans) for each row of ``docs`` (doc_id, text): kind, start, end (exclusive), value of each span.

    Kinds are email, ip, card and phone, and ``term`` for a word that discloses a value of some text.  A null text counts as
    empty and has no spans.  Repeated rows give repeated results; further columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), row_key("doc_id", "text").alias("row_key"))
    base = in_order([matches(F.col("text"), kind, rank, p) for rank, (kind, p) in enumerate(PATTERNS.items())])
    found = texts.withColumn("base", F.filter(base, _valid))
    values = F.array_distinct(F.transform("base", lambda s: F.xxhash64(s["value"])))
    holders = stored(found.filter(F.size("base") > 0).select("row_key", "text", values.alias("values")))
    terms = stored(disclosing_terms(texts, holders))
    # Few words disclose anything, so words are compared with them before they leave their task if the terms are few enough.
    sent = F.broadcast if terms.count() <= MOST_BROADCAST else lambda rows: rows

    written = lambda rows: rows.select("row_key", F.explode(_words(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    told = written(holders).join(sent(terms), "term", "left_semi").union(written(texts).join(sent(terms.filter("elsewhere")), "term", "left_semi"))
    told = told.groupBy("row_key").agg(F.collect_set("word").alias("told"))
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join("told", "|"), F.lit(f")(?!{_LETTER})"))
    apart = lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    marked = F.filter(matches(F.col("text"), "term", len(PATTERNS), pattern), apart)
    spans = F.when(F.col("told").isNull(), F.col("base")).otherwise(in_order([F.col("base"), marked]))
    return found.join(told, "row_key", "left").select("doc_id", "text", spans.alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with each value generalised to its kind in brackets, and each disclosing term removed."""
    def cut(done: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        gap = F.substring("text", done["at"] + 1, s["start"] - done["at"])
        more = F.struct(s["end"].alias("at"), F.concat(done["out"], gap, label).alias("out"))
        inside = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))
        return F.when(s["start"] >= done["at"], more).otherwise(inside)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text")))
    return find_personal_data(docs).select("doc_id", F.aggregate("spans", begin, cut, rest).alias("text"))
