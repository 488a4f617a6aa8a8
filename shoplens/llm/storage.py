"""Tables between the steps of a job, and joins with groups of very different sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.storage import stored

__all__ = ["join_groups", "stored"]

# As many of the largest groups are sent to their rows, wherever these lie.
LARGEST_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add to each row its group's columns; ``groups`` has one row per ``key`` and its ``size``.

    The largest groups, a bounded number, are broadcast.  So the rows of a
    group that holds much of the table stay spread over all tasks, and only
    rows of smaller groups are shuffled by the key.
    """
    largest = groups.orderBy(F.desc("size"), key).limit(LARGEST_GROUPS)
    largest = F.broadcast(stored(largest.drop("size"), "largest-groups"))
    others = groups.drop("size").join(largest, key, "left_anti")
    return rows.join(largest, key).unionByName(rows.join(largest, key, "left_anti").join(others, key))
