"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Because the limit is the same for all texts, the hashes kept are a fair sample of a text's shingles
whatever its length, the fingerprint of a union is the union of the fingerprints, and the share of a
short text found in a very long one can be read off directly. A fingerprint is a string of
``WIDTH`` hexadecimal digits for each hash, in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shardfold.llm.shingles import distinct_by_text, shingle_hashes

#: One in this many shingle hashes is kept.
KEPT = 4
WIDTH = 8


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, from shingles of five words with A-Z read as a-z.

    A text none of whose hashes is low enough keeps its lowest one. NULL and texts without words
    have an empty fingerprint.
    """
    out = []
    for _, hashes, ends in shingle_hashes(texts):
        low = hashes < np.uint64((1 << 64) // KEPT)
        sizes = np.diff(ends)
        some = sizes > 0
        missing = some.copy()
        missing[some] = ~np.logical_or.reduceat(low, ends[:-1][some]) if some.any() else False
        if missing.any():
            least = np.minimum.reduceat(hashes, ends[:-1][missing | some])
            lowest = np.zeros(len(sizes), np.uint64)
            lowest[some] = least
            low |= hashes == np.repeat(np.where(missing, lowest, np.uint64(0)), sizes)
        kept_ends = np.concatenate([[0], np.cumsum(low)])[ends]
        kept, kept_ends = distinct_by_text(hashes[low] >> np.uint64(32), kept_ends)
        digits = kept.astype(">u4").tobytes().hex()
        out += [digits[WIDTH * a : WIDTH * b] for a, b in zip(kept_ends[:-1], kept_ends[1:])]
    return pa.array(out, pa.string())


def _hashes(fingerprint: str | None) -> set[int]:
    return set(memoryview(bytes.fromhex(fingerprint or "")).cast("I"))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of the shingles of either text that both have; two empty texts are alike."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x == y:
            out.append(1.0)
            continue
        x, y = _hashes(x), _hashes(y)
        both = len(x & y)
        out.append(both / max(1, len(x) + len(y) - both))
    return pa.array(out, pa.float64())


@F.arrow_udf(DoubleType())
def containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of the first text's shingles that the second has; an empty text is contained."""
    pairs = ((_hashes(x), _hashes(y)) for x, y in zip(a.to_pylist(), b.to_pylist()))
    return pa.array([len(x & y) / len(x) if x else 1.0 for x, y in pairs], pa.float64())


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    hashes = F.array_union(*(F.regexp_extract_all(x, F.lit("([0-9a-f]{8})")) for x in (a, b)))
    return F.array_join(F.array_sort(hashes), "")


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` in each row, and the likeness of ``text`` to it and to ``next_text``."""
    marked = texts.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        fingerprint("next_text").alias("next_fingerprint"),
    )
    return marked.withColumns(
        {"near_edited": likeness("fingerprint", "edited_fingerprint"), "near_next": likeness("fingerprint", "next_fingerprint")}
    ).drop("next_fingerprint")
