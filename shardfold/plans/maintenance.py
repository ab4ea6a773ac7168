"""Keeping ODS tables fast to read: months of many small files are rewritten into few large ones."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from shardfold.plans.upsert import PARTITION_COL
from shardfold.sources.lake import Lake

SMALL_FILE, LARGE_FILE = 16 << 20, 256 << 20


def merge_small_files(lake: Lake, name: str, small: int = SMALL_FILE, large: int = LARGE_FILE) -> str | None:
    """Rewrite the months of ``name`` whose files average under ``small`` bytes, as few files of about ``large`` bytes.

    All other months keep their files. The rewritten months appear in one step, so readers see every row
    once before, during and after; a run that stops leaves the old files in use. Returns the new
    version, or None if no month needed it.
    """
    profile = lake.file_profile(name, PARTITION_COL)
    months = profile.where((F.col("files") > 1) & (F.col("bytes") < F.col("files") * small)).orderBy(PARTITION_COL).collect()
    if not months:
        return None
    files = [max(1, -(-month["bytes"] // large)) for month in months]
    first = dict(zip((month[PARTITION_COL] for month in months), accumulate([0, *files])))
    rows = lake.read(name).where(F.col(PARTITION_COL).isin(list(first)))

    def of_month(values: dict[str, int]):
        return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col(PARTITION_COL)]

    # The share of a month a row falls into depends on the row alone, so a task run again writes the same rows.
    share = F.pmod(F.xxhash64(*(c for c in rows.columns if c != PARTITION_COL)), of_month(dict(zip(first, files))))
    dealt = rows.repartitionById(sum(files), (of_month(first) + share).cast("int"))
    return lake.replace_partitions(name, dealt, first, PARTITION_COL, rebalance=False)
