"""Periods of validity: which version of a key held from when to when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfold.functions.temporal import DEFAULT_VERSION, TimeLike, version_key
from shardfold.operators.dedup import latest_per_key


def version_history(
    df: DataFrame, keys: Sequence[str], version_col: str, default_version: TimeLike = DEFAULT_VERSION
) -> DataFrame:
    """One row per key and version, with ``valid_from``, ``valid_to`` and ``is_current``.

    A version holds until the key's next later one; the last has no end. A NULL version counts as
    ``default_version``. Rows that tie on key and version are settled as in ``latest_per_key``. Repeated rows
    are dropped before the periods are formed, so a row repeated very often never piles up in one task.
    """
    dated = df.withColumn("valid_from", version_key(df, version_col, default_version))
    versions = latest_per_key(dated, [*keys, "valid_from"], version_col)
    later = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return versions.withColumn("valid_to", later).withColumn("is_current", F.col("valid_to").isNull())
