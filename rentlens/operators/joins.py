"""Joins between per-group data and rows with potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's row in ``groups``. The join is null-safe, so null keys match as in ``groupBy``.

    The null-safe condition also mitigates skew when ``groups`` is too large to broadcast. After a plain equi-join, an
    aggregation on a superset of the join keys would reuse the join's partitioning, leaving a hot key in one task for
    both steps. With this join, Spark splits the skewed partition and the aggregation shuffles on all of its own keys.
    """
    key_aliases = {key: f"group_{key}" for key in keys}
    join_condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
