"""First-value product dimension built in one aggregation.

``groupBy(product_id).agg(min_by(attributes, order))`` is a declarative
aggregate with partial (map-side) aggregation, so the hot product that holds
a tenth of the log is reduced inside each map task before the shuffle.
Spark's ``first()`` depends on row order and is not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import PRODUCT_ATTRIBUTES

# Earliest logged row of a product: event time, then arrival time, then user.
FIRST_ROW_ORDER = ("event_time", "received_at", "user_id")


def first_row_attributes(events: DataFrame, key: str = "product_id",
                         attributes: Sequence[str] = PRODUCT_ATTRIBUTES,
                         order: Sequence[str] = FIRST_ROW_ORDER) -> DataFrame:
    """One row per key with all attributes taken together from its earliest row (nulls kept).

    Rows tied on ``order`` are copies in a clean log; the attributes are
    appended to the ordering so that the pick stays deterministic otherwise.
    """
    picked = F.min_by(F.struct(*attributes), F.struct(*order, *attributes)).alias("_first")
    return events.groupBy(key).agg(picked).select(key, *[F.col(f"_first.{a}").alias(a) for a in attributes])


def _present(events: DataFrame, attribute: str) -> Column:
    col = F.col(attribute)
    if dict(events.dtypes)[attribute] == "string":
        return col.isNotNull() & (col != F.lit(""))
    return col.isNotNull()


def first_present_attributes(events: DataFrame, key: str = "product_id",
                             attributes: Sequence[str] = PRODUCT_ATTRIBUTES,
                             order: Sequence[str] = FIRST_ROW_ORDER) -> DataFrame:
    """Each attribute separately from the earliest row where it is present.

    Text counts as missing when null or empty; ``min_by`` skips rows whose
    ordering is null, so the ordering is nulled where the attribute is missing.
    Rows tied on ``order`` give the smallest value.
    """
    aggs = [F.min_by(F.col(a), F.when(_present(events, a), F.struct(*order, a))).alias(a) for a in attributes]
    return events.groupBy(key).agg(*aggs)
