"""Positions of regular-expression matches in whole texts, with built-in expressions only.

Spark's functions return what a pattern matches but not where.  The text
between the matches gives the positions: they are running sums of lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Running sums are made in blocks, so their cost is linear in the number of matches.
BLOCK = 256
SPAN = "struct<start:bigint,end:bigint,first_byte:bigint,last_byte:bigint,value:string>"


def _positions(steps: Column) -> Column:
    """Spans from pairs of a match and the text since the match before it."""
    none = F.array().cast(f"array<{SPAN}>")

    def state(chars: Column, octets: Column) -> Column:
        return F.struct(chars.alias("chars"), octets.alias("bytes"), none.alias("spans"))

    def step(acc: Column, s: Column) -> Column:
        start = acc["chars"] + F.length(s["gap"])
        first = acc["bytes"] + F.octet_length(s["gap"])
        end, last = start + F.length(s["value"]), first + F.octet_length(s["value"])
        span = F.struct(start.alias("start"), end.alias("end"), first.alias("first_byte"), last.alias("last_byte"),
                        s["value"].alias("value"))
        return F.struct(end.alias("chars"), last.alias("bytes"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def block(done: Column, at: Column) -> Column:
        before = F.element_at(done, -1)
        return F.concat(done, F.array(F.aggregate(F.slice(steps, at, BLOCK), state(before["chars"], before["bytes"]), step)))

    zero = F.lit(0).cast("bigint")
    starts = F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK))
    spans = F.transform(F.aggregate(starts, F.array(state(zero, zero)), block), lambda b: b["spans"])
    return F.when(F.size(steps) > 0, F.flatten(spans)).otherwise(none)


def with_spans(df: DataFrame, name: str, text: str, pattern: str, hint: Column | None = None) -> DataFrame:
    """Add the array ``name`` of the places where ``pattern`` matches in the column ``text``.

    ``start`` and ``end`` count code points from 0, end exclusive;
    ``first_byte`` and ``last_byte`` count bytes in the same way.  Texts for
    which ``hint`` is false are known to hold no match and aren't searched.
    """
    values, steps = f"{name}_values", f"{name}_steps"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    df = df.withColumn(values, found if hint is None else F.when(hint, found).otherwise(F.array().cast("array<string>")))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    pairs = F.arrays_zip(gaps.alias("gap"), F.col(values).alias("value"))
    df = df.withColumn(steps, F.when(F.size(values) > 0, pairs).otherwise(
        F.array().cast("array<struct<gap:string,value:string>>")))
    return df.withColumn(name, _positions(F.col(steps))).drop(values, steps)
