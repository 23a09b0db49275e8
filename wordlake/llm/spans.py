"""Pattern matches with their places in the text, from built-in functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"


def matches(text: Column, kind: str, rank: int, pattern: str | Column) -> Column:
    """The leftmost matches of the pattern that don't overlap, as spans in code points.

    The matches and the stretches between them make up the text, so their lengths give the places.
    """
    pattern = F.lit(pattern)

    def place(parts: Column) -> Column:
        found, size = F.size(parts["found"]), F.ceil(F.sqrt(F.size(parts["found"]))).cast("int")

        def add(done: Column, i: Column) -> Column:
            value = F.get(parts["found"], i)
            start = done["at"] + F.length(F.get(parts["between"], i))
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(value)).alias("end"),
                            F.lit(kind).alias("kind"), value.alias("value"))
            return F.struct((start + F.length(value)).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        def add_block(done: Column, block: Column) -> Column:
            places = F.sequence(block * size, F.least((block + 1) * size, found) - 1)
            begin = F.struct(done["at"].alias("at"), F.expr(NO_SPANS).alias("spans"))
            return F.aggregate(places, begin, add, lambda own: F.struct(
                own["at"].alias("at"), F.concat(done["blocks"], F.array(own["spans"])).alias("blocks")))

        # A list is copied for each addition, so spans are gathered in blocks of the square root of their number.
        begin = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{SPAN}>>)").alias("blocks"))
        blocks = F.sequence(F.lit(0), F.floor((found - 1) / size).cast("int"))
        return F.aggregate(blocks, begin, add_block, lambda done: F.flatten(done["blocks"]))

    parts = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    placed = F.element_at(F.transform(F.array(parts), place), 1)
    return F.when(F.rlike(text, pattern), placed).otherwise(F.expr(NO_SPANS))


def in_order(parts: list[Column]) -> Column:
    """All spans by start, then by the order of their kinds."""
    return F.sort_array(reduce(F.concat, parts))


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
