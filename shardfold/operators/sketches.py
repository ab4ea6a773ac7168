"""Approximate answers in bounded memory: distinct keys, version quantiles, frequent words.

* Distinct keys use Spark's HyperLogLog sketch over a hash of the key tuple.
* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary per task).
* Frequent words use Spark's ``approx_top_k``: a summary per task of the words met most, merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.functions.text import java_split_spaces


def approx_distinct_keys(df: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """One row: ``est_keys``, the estimated number of distinct key tuples (NULL parts equal).

    The sketch takes one 64-bit hash per tuple. Hashing skips NULLs, so which parts are NULL is hashed
    too. The standard error is at most ``rsd``.
    """
    parts = [F.col(f"`{k}`") for k in keys]
    key = F.xxhash64(*parts, *[part.isNull() for part in parts])
    size = min(21, max(4, math.ceil(math.log2((1.04 / rsd) ** 2))))
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, size)).cast("double").alias("est_keys"))


DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float] = DECILES, accuracy: int = 10000) -> DataFrame:
    """One row per ``q``: a value of ``column`` whose rank lies within N / ``accuracy`` of ``q * N``.

    NULLs are ignored; every returned value occurs in the input.
    """
    values = F.percentile_approx(F.col(column), list(qs), accuracy)
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), values.alias("v"))
    return df.agg(zipped.alias("z")).select(F.inline("z")).select(
        F.col("q").cast("double").alias("q"), F.col("v").alias(f"{column}_q")
    )


def frequent_words(
    lines: DataFrame, line_col: str = "line", support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Words making up more than ``support`` of all tokens, with estimated counts ``est_n``.

    An estimate never lies below the true count, and at most ``error * W`` above it, for W tokens. So every
    word above ``support`` is reported, and none below ``support - error``.
    """
    tracked = math.ceil(0.75 * 3.5 / error)  # the summary's error is 3.5 over its size, of which it fills 3/4
    most = math.ceil(1 / (support - error))
    tokens = lines.select(F.explode(java_split_spaces(F.col(line_col))).alias("word"))
    top = F.expr(f"approx_top_k(word, {most}, {max(tracked, most)})")
    found = tokens.agg(F.count(F.lit(1)).alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= support * F.col("total")).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("est_n")
    )
