"""Remove passages that repeat anywhere earlier in the corpus, to the byte.

A string of ``LENGTH`` bytes repeats an earlier one only if both have the same anchor: the least
hash of the ``GRAM``-byte pieces inside. Strings that follow each other mostly share their anchor,
so a text falls into stretches, one per anchor. A stretch that occurred before as a whole goes. One
whose anchor is known from other surroundings may repeat in part. Those are dealt by anchor into
shards, and each shard gets a suffix array: ranks are refined by doubling, the common prefixes of
neighbours follow from Kasai's order, and strings of earlier shards are found by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from shardfold.llm.shingles import mixed, powers, text_chunks
from shardfold.session import scratch_path

LENGTH, GRAM = 100, 32
#: Bytes of a shard.
SHARD = 4 << 20

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(41).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 30) - 1)
_STRETCH = "id bigint, anchor bigint, content bigint, place bigint"


class _Hashes:
    """Hashes of any part of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.shift = powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per stretch: its text, the hashes of anchor and content, and its first and last string's start."""
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = _Hashes(data)
    places = np.arange(len(data) - GRAM + 1)
    least = (hashes.of(places, places + GRAM) & ~_PLACE) | places.astype(np.uint64)
    wide, width = 1, LENGTH - GRAM + 1
    while 2 * wide <= width:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[:strings], least[width - wide :][:strings])
    anchor = (least & _PLACE).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(strings), "right") - 1
    whole = np.arange(strings) + LENGTH <= offsets[text + 1]
    new = np.ones(strings, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    low = np.flatnonzero(new)
    high = np.append(low[1:], strings) - 1
    low, high = low[whole[low]], high[whole[low]]
    at = anchor[low]
    content = hashes.of(low, high + LENGTH) ^ mixed((at - low).astype(np.uint64) + np.uint64(LENGTH))
    return text[low], hashes.of(at, at + GRAM), content, low, high


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of (id, text_hash, text). One seen in this batch before is marked and needs no further look."""
    for batch in batches:
        ids, texts_hash = (batch.column(i).to_numpy() for i in (0, 1))
        parts = []
        for first, data, offsets in text_chunks(batch.column(2)):
            text, anchor, content, low, high = stretches(data, offsets)
            parts.append((text + first, anchor, content, low - offsets[text], high - offsets[text]))
        if not parts:
            continue
        text, anchor, content, low, high = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(content)
        same = content[order[1:]] == content[order[:-1]]
        order = order[np.append(same, False) | np.insert(same, 0, False)]
        order = order[np.lexsort((low[order], texts_hash[text[order]], ids[text[order]], content[order]))]
        again = np.zeros(len(text), bool)
        begins = np.append(True, content[order[1:]] != content[order[:-1]])[: len(order)]
        first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
        own, other = ((ids[text[x]], texts_hash[text[x]], low[x]) for x in (order, first))
        again[order] = np.any([a != b for a, b in zip(own, other)], axis=0)
        spread = np.where(again, mixed(content + low.astype(np.uint64) + ids[text].astype(np.uint64)), anchor)
        place = (((texts_hash[text].astype(np.int64) << 31 | low) << 7 | high - low) << 1) | again
        columns = ids[text], spread.view(np.int64), content.view(np.int64), place
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [f.split()[0] for f in _STRETCH.split(", ")])


def _unpacked() -> list[Column]:
    """``text_hash``, ``low``, ``high`` and ``again`` of a stretch, which share one number to keep the shuffle small."""
    place = F.col("place")
    low = F.shiftright(place, 8).bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    size = F.shiftright(place, 1).bitwiseAND(F.lit(127)).cast("int")
    again = place.bitwiseAND(F.lit(1)) == 1
    return [F.shiftright(place, 39).cast("int").alias("text_hash"), low.alias("low"), (low + size).alias("high"), again.alias("again")]


def _eights(data: np.ndarray) -> np.ndarray:
    """Per place the eight bytes from there as one number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    return key


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of ``data`` in the order of the bytes from there to the end.

    Places are sorted by eight bytes first. Then those that still share a rank are sorted by the rank
    of the place as many bytes on, which doubles the bytes compared each time.
    """
    n = len(data)
    key = _eights(data)
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    known = 8
    while known < n:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        places = order[open_]
        both = rank[places] * (n + 1) + rank[np.minimum(places + known, n)]
        by = np.argsort(both)
        places, both = places[by], both[by]
        order[open_] = places
        new[open_[1:]] = both[1:] != both[:-1]
        rank[places] = np.maximum.accumulate(np.where(new[open_], open_, 0)) + 1
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Per place in ``order``: bytes in common with the place before it.

    Going through the text in its own order, a place has at most one byte less in common with its
    neighbour than the place before had, and exactly one less if the bytes before both are equal. So
    only the other places are compared.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    same = (before > 0) & (np.arange(n) > 0)
    same[same] = data[np.flatnonzero(same) - 1] == data[before[same] - 1]
    common = np.zeros(n, np.int64)
    eights = np.append(_eights(data), np.zeros(1, np.uint64))
    left = np.flatnonzero(~same & (before >= 0))
    while len(left):
        differ = eights[np.minimum(left + common[left], n)] ^ eights[np.minimum(before[left] + common[left], n)]
        for i in range(8):
            common[left] += differ < np.uint64(1 << (56 - 8 * i))
        left = left[(differ == 0) & (np.maximum(left, before[left]) + common[left] < n)]
    common = np.minimum(common, n - np.maximum(np.arange(n), before))
    last = np.maximum.accumulate(np.where(same, 0, np.arange(n)))
    return np.maximum(common[last] - (np.arange(n) - last), 0)[order]


def _repeats(data: np.ndarray, starts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``starts`` begin a string that begins earlier too, or whose hash is ``known``; and all hashes."""
    order = suffix_array(data)
    valid = np.zeros(len(data), bool)
    valid[starts] = True
    group = np.zeros(len(data), np.int64)
    group[order] = np.cumsum(common_prefixes(data, order) < LENGTH)
    earliest = np.full(len(data) + 2, len(data))
    np.minimum.at(earliest, group[starts], starts)
    hashes = _Hashes(data).of(starts, starts + LENGTH)
    found = earliest[group[starts]] < starts
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        found |= known[at] == hashes
    return found, hashes


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans (id, text_hash, low, high) of repeated bytes among stretches (id, text_hash, low, content, anchor).

    They come anchor by anchor, each in order. Equal strings share their anchor, so what is remembered of earlier
    shards are the strings of the one anchor that goes on in the next.
    """
    known, last_anchor = np.zeros(0, np.uint64), None

    def spans(rows: list) -> pa.RecordBatch:
        nonlocal known, last_anchor
        sizes = np.array([len(r[3]) for r in rows])
        begins = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join([r[3] for r in rows]), np.uint8)
        owner = np.repeat(np.arange(len(rows)), sizes - LENGTH + 1)
        starts = np.arange(len(owner)) + (LENGTH - 1) * owner
        found, hashes = _repeats(data, starts, known)
        anchors = np.array([r[4] for r in rows])
        new_strings = hashes[(anchors[owner] == anchors[-1]) & ~found]
        known = np.union1d(known, new_strings) if last_anchor == anchors[-1] else np.sort(new_strings)
        last_anchor = anchors[-1]
        starts, owner = starts[found], owner[found]
        new = np.ones(len(starts), bool)
        new[1:] = (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1 if len(first) else first
        own = owner[first]
        base = np.array([r[2] for r in rows])[own] - begins[own]
        columns = [pa.array([rows[i][0] for i in own], pa.int64()), pa.array([rows[i][1] for i in own], pa.int32())]
        columns += [pa.array((starts[x] + base).astype(np.int32)) for x in (first, last)]
        return pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "low", "high"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            size += len(row[3])
            if size >= SHARD:
                yield spans(rows)
                rows, size = [], 0
    if rows:
        yield spans(rows)


_KEPT = StructType().add("kept", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType())


@F.arrow_udf(_KEPT)
def _without(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """Each text's bytes without the strings that start from a low to its high, how many went, and in how many runs."""
    kept, removed, runs = [], [], []
    for text, low, high in zip(texts.cast(pa.binary()), lows, highs):
        data = text.as_py()
        low, high = (np.array(x.as_py() or [], np.int64) for x in (low, high))
        if len(low):
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, low, 1)
            np.add.at(depth, high + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            data = np.frombuffer(data, np.uint8)[~gone].tobytes()
        else:
            removed.append(0)
            runs.append(0)
        kept.append(data)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], _KEPT.names)


def _parts(text: Column, stretches: Column) -> Column:
    """The bytes of each of the ``stretches`` (low, high, anchor) of one text, which is held once for all of them."""

    def part(data: Column, s: Column) -> Column:
        content = F.substring(data, s["low"] + 1, s["high"] - s["low"] + LENGTH)
        return F.struct(s["low"].alias("low"), content.alias("content"), s["anchor"].alias("anchor"))

    return F.flatten(F.transform(F.array(text.cast("binary")), lambda data: F.transform(stretches, lambda s: part(data, s))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_bytes``, and its bytes ``kept`` with ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document with
    a smaller id, or before it in its own. Rows without id come last. Rows that repeat each other
    count as one document; of different texts with one id, the order is fixed but arbitrary.
    """
    text = F.coalesce("text", F.lit(""))
    no_id = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce("doc_id", no_id).alias("id"), F.hash(text).bitwiseAND(F.lit((1 << 24) - 1)).alias("text_hash"), text.alias("text"))
    found = texts.mapInArrow(_stretch_rows, _STRETCH)
    in_order = Window.partitionBy("anchor", "content").orderBy("id", F.shiftright("place", 1))
    surroundings = Window.partitionBy("anchor")
    seen = found.withColumn("later", F.rank().over(in_order) > 1).withColumn(
        "partly", F.min("content").over(surroundings) != F.max("content").over(surroundings)
    )
    marks = seen.select("id", *_unpacked(), "anchor", "later", "partly").withColumn("whole", F.col("again") | F.col("later"))
    marks = marks.where("whole or partly").select("id", "text_hash", "low", "high", F.expr("if(whole, NULL, anchor)").alias("anchor"), "whole")
    path = scratch_path(docs.sparkSession, "stretches")
    marks.write.parquet(path)
    marks = docs.sparkSession.read.parquet(path)

    key = ["id", "text_hash"]
    open_ = marks.where("not whole").groupBy(*key).agg(F.collect_set(F.struct("low", "high", "anchor")).alias("s"))
    strings = texts.join(open_, key).dropDuplicates(key).select(*key, F.inline(_parts(F.col("text"), F.col("s"))))
    dealt = strings.repartition("anchor").sortWithinPartitions("anchor", "id", "text_hash", "low")
    spans = marks.where("whole").select(*key, "low", "high").unionByName(
        dealt.mapInArrow(_shard_rows, "id bigint, text_hash int, low int, high int")
    )
    spans = spans.groupBy(*key).agg(F.collect_list(F.struct("low", "high")).alias("s"))
    result = texts.join(spans, key, "left").withColumn("r", _without("text", F.col("s.low"), F.col("s.high")))
    return result.select(F.nullif("id", no_id).alias("doc_id"), F.octet_length("text").cast("bigint").alias("n_bytes"), "r.*")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages found earlier in the corpus are gone."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
