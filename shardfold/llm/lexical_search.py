"""Rank all documents for each of a set of items by the words they share, without an index of documents.

The words of all items go into one Aho-Corasick automaton, each with a space on either side, and every
text is read once through it. A word found leads to the items that have it. Items of very
many words in total are searched in blocks, so what is broadcast never outgrows ``BLOCK`` words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfold.session import scratch_path

#: Words of items searched for at once, counted once per item.
BLOCK = 1 << 20
#: Scores held at once in a task.
SCORES = 1 << 21

#: Bytes of UTF-8 as they are searched: A-Z as a-z, and all that is in no word as a space.
_SEARCHED = bytes(b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_HITS = "doc_id bigint, n int, words array<int>, times array<int>"
_RANKED = "item int, doc_id bigint, score bigint"


def split_words(text: str | None) -> list[str]:
    """The words of a text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return [word.decode() for word in (text or "").encode().translate(_SEARCHED).split()]


def _automaton(words: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, word in enumerate(words):
        found.add_word(f" {word.encode().decode('latin-1')} ", number)
    found.make_automaton()
    return found


def _hits(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    """Per document with any word: how many it has, which of the automaton's are among them and how often."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in batches:
            ids, ns, words, times = [], [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                data = (text.as_py() or b"").translate(_SEARCHED)
                n = len(data.split())
                if n:
                    counts = Counter(map(itemgetter(1), known.iter(f" {data.decode('latin-1')} ")))
                    ids.append(doc_id.as_py())
                    ns.append(n)
                    words.append(list(counts))
                    times.append(list(counts.values()))
            kinds = pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())
            columns = [pa.array(x, kind) for x, kind in zip((ids, ns, words, times), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "words", "times"])

    return docs.select("doc_id", "text").mapInArrow(scan, _HITS)


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)
        self.held = np.zeros((3, 0), np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents (rows) for all items (columns)."""
        row, item = np.nonzero(scores >= self.least)
        item, doc_id, score = np.concatenate([self.held, [item, ids[row], scores[row, item]]], axis=1)
        order = np.lexsort((doc_id, -score, item))
        ordered = item[order]
        place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        self.held = np.array([item, doc_id, score])[:, order[place < self.top]]
        last = order[place == self.top - 1]
        self.least[item[last]] = score[last]


def _best_in_task(hits: DataFrame, postings: Broadcast, docs: int, length: int, items: int, top: int) -> DataFrame:
    """Each task's best documents for every item, from the words found and the items that each leads to."""
    no_id = (1 << 63) - 1

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, starts, of_word = postings.value
        best = _Best(items, top)
        step = max(1, SCORES // items)
        for batch in batches:
            for at in range(0, len(batch), step):
                ids, n, words, times = batch.slice(at, step).columns
                m = np.array([10 + 90 * x * docs // length for x in n.to_pylist()], np.int64)
                row = np.repeat(np.arange(len(ids)), words.value_lengths().to_numpy())
                word, tf = (x.flatten().to_numpy().astype(np.int64) for x in (words, times))
                part = weights[word] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[row]))
                scores = np.zeros((len(ids), items), np.int64)
                share = starts[word + 1] - starts[word]
                for low, high in _runs(np.cumsum(share), SCORES):
                    each = share[low:high]
                    first = np.repeat(starts[word[low:high]] - (np.cumsum(each) - each), each)
                    item = of_word[first + np.arange(len(first))]
                    np.add.at(scores.ravel(), np.repeat(row[low:high] * items, each) + item, np.repeat(part[low:high], each))
                best.add(ids.fill_null(no_id).to_numpy(), scores)
        item, doc_id, score = best.held
        columns = [pa.array(item.astype(np.int32)), pa.array(doc_id, mask=doc_id == no_id), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return hits.mapInArrow(rank, _RANKED)


def _runs(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of entries whose shares, summed up in ``ends``, make about ``size`` each."""
    low = 0
    while low < len(ends):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + size, "right")))
        yield low, high
        low = high


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text), by rank.

    A word counts more the fewer documents have it, and the more often it is in a document for the
    document's length. Documents that share no word with an item are never returned; equal scores go by ``doc_id``,
    NULL last. Each row of ``docs`` is a document of its own. Items with the same ``item_id``, NULL too, are one item
    with the words of all. NULL texts have no words.
    """
    spark = docs.sparkSession
    own_words = F.udf(lambda text: sorted(set(split_words(text))), "array<string>")
    wanted = items.select("item_id", F.explode(own_words("text")).alias("word")).distinct()
    path = scratch_path(spark, "item-words")
    wanted.write.parquet(path)
    wanted = spark.read.parquet(path)
    blocks = -(-wanted.count() // BLOCK)
    found = None
    for block in range(blocks):
        part = _ranked_block(docs, wanted.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block), top)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return wanted.selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score").where("false")
    return found


def _ranked_block(docs: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    """`ranked_documents` for the items whose words (item_id, word) are ``wanted``, about ``BLOCK`` rows."""
    spark = docs.sparkSession
    coded = [column.combine_chunks().dictionary_encode("encode") for column in wanted.toArrow().columns]
    item, word = (column.indices.to_numpy() for column in coded)
    ids, words = (column.dictionary for column in coded)
    order = np.lexsort((item, word))
    starts = np.searchsorted(word[order], np.arange(len(words) + 1))

    path = scratch_path(spark, "word-hits")
    _hits(docs, spark.sparkContext.broadcast(_automaton(words.to_pylist()))).write.parquet(path)
    hits = spark.read.parquet(path)
    total, length = hits.agg(F.count("n"), F.sum(F.col("n").cast("bigint"))).first()
    holding = hits.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    weights = np.zeros(len(words), np.int64)
    for r in holding:
        weights[r["word"]] = math.floor(1000 * math.log((2 * total + 2) / (2 * r["count"] + 1)))

    postings = spark.sparkContext.broadcast((weights, starts, item[order]))
    best = _best_in_task(hits, postings, total, length or 1, len(ids), top)
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"item": np.arange(len(ids), dtype=np.int32), "item_id": ids}))
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
