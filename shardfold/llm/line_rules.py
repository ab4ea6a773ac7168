"""Quality rules for documents, with lines that too many documents of a host share counted out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.llm.words import ASCII_SPACE, word_array
from shardfold.session import scratch_path

SYMBOLS = "#*$%&|<>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more among ``words``.

    Each window's hash is packed into one long with its position, so one sort of longs brings equal
    windows together; the covered words are then counted from the sorted positions.
    """
    n = F.size(words)
    bits = F.length(F.bin(n.cast("bigint")))
    hashes = F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )

    def window(packed: Column) -> Column:
        return F.call_function("shiftright", packed, bits)

    def twice(s: Column) -> Column:
        return F.filter(
            s, lambda x, i: (window(x) == window(F.get(s, i + 1))) | (window(x) == window(F.get(s, i - 1)))
        )

    def reach(at: Column) -> Column:
        return F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))).cast("bigint"))

    def covered(found: Column) -> Column:
        packed = F.transform(found, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("bigint")))
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        places = _let(F.sort_array(packed), lambda s: F.sort_array(F.transform(twice(s), lambda x: x.bitwiseAND(mask))))
        return _let(places, lambda at: F.aggregate(reach(at), F.lit(0).cast("bigint"), lambda total, x: total + x))

    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(n < 4, F.lit(0)).otherwise(counted).cast("bigint")


def _fails(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short, or repeats itself too much."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of each ``text`` and ``base_failed``; a NULL text measures as an empty one."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, ASCII_SPACE, "")) > 0)
    measured = docs.withColumn("__words", word_array(F.col("text"))).withColumn("__lines", lines)
    return (
        measured.withColumn("n_words", F.size("__words").cast("bigint"))
        .withColumn("word_chars", F.length(F.translate(text, ASCII_SPACE, "")).cast("bigint"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"))
        .withColumn("n_repeat_words", repeated_window_words(F.col("__words")))
        .withColumn("base_failed", _fails(F.col("n_words"), F.col("n_repeat_words")))
        .drop("__words", "__lines")
    )


def line_hashes(text: Column) -> Column:
    """A hash per line of ``text``, in lower case, with digits as one class and white space runs as one space."""
    plain = F.regexp_replace(F.translate(F.lower(text), "123456789", "000000000"), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.xxhash64(F.trim(line)))


def shared_lines(docs: DataFrame, least_docs: int = 2, most_share: float = 0.05) -> DataFrame:
    """Per ``host``, the hashes of the ``lines`` that too many of its documents share.

    A line counts once per document of the host. It is over the limit in more than ``least_docs`` documents and more than
    ``most_share`` of the host's, so small hosts are judged like large ones, and the list of a large host stays as
    short as a few documents. Hosts without such a line have no row.
    """
    lines = docs.select("doc_id", "host", F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line_hash"))
    seen = lines.where(F.col("line_hash") != F.xxhash64(F.lit(""))).distinct()
    counts = seen.groupBy("host", "line_hash").agg(F.count(F.lit(1)).alias("found_in")).where(F.col("found_in") > least_docs)
    known = docs.select(F.col("host").alias("of"), "doc_id").distinct()
    hosts = known.groupBy("of").agg(F.count(F.lit(1)).alias("host_docs"))
    over = counts.join(hosts, F.col("host").eqNullSafe(F.col("of"))).where(F.col("found_in") > most_share * F.col("host_docs"))
    return over.groupBy("host").agg(F.collect_list("line_hash").alias("lines"))


def _without_lines(text: Column, shared: Column) -> Column:
    """``text`` without the lines whose hashes are ``shared``; NULL if it has none of them."""

    def rest(hashes: Column) -> Column:
        own = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(shared, F.get(hashes, i)))
        return F.when(F.arrays_overlap(hashes, shared), F.array_join(own, "\n"))

    return F.when(shared.isNotNull(), _let(line_hashes(text), rest))


def quality_rules(docs: DataFrame, least_docs: int = 2, most_share: float = 0.05, least_left: float = 0.3) -> DataFrame:
    """The measures of each row of ``docs`` (doc_id, host, text), what is left of its text, and the verdict ``kept``.

    Lines shared too widely on a document's host are taken out, which leaves ``text_left`` with ``words_left``
    words. A document goes if its own text or the text left fails the rules, or if fewer than ``least_left`` of its
    words remain. NULL ids and hosts are values like any other. Further columns stay, unless they are
    named like a measure, ``text_left``, ``words_left`` or ``kept``, which replace them.
    """
    path = scratch_path(docs.sparkSession, "shared-lines")
    shared_lines(docs, least_docs, most_share).select(F.col("host").alias("__of"), F.col("lines").alias("__shared")).write.parquet(path)
    # Read from files, the lists have a known size: while it is small, no text is shuffled to meet them.
    shared = docs.sparkSession.read.parquet(path)
    measured = text_measures(docs.join(shared, F.col("host").eqNullSafe(F.col("__of")), "left"))
    rest = measured.withColumn("__rest", _without_lines(F.col("text"), F.col("__shared")))
    rest = rest.withColumn("__words", F.when(F.col("__rest").isNotNull(), word_array(F.col("__rest"))))
    words_left = F.when(F.col("__rest").isNull(), F.col("n_words")).otherwise(F.size("__words").cast("bigint"))
    repeats = F.when(F.col("__rest").isNull(), F.col("n_repeat_words")).otherwise(repeated_window_words(F.col("__words")))
    judged = rest.withColumn("text_left", F.coalesce("__rest", "text")).withColumn("words_left", words_left)
    enough = F.col("words_left") >= least_left * F.col("n_words")
    kept = ~F.col("base_failed") & enough & ~_fails(F.col("words_left"), repeats)
    return judged.withColumn("kept", kept).drop("text", "__of", "__shared", "__rest", "__words")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict per document of ``documents``, each source being a host."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.col("source").alias("host"), "text")
    return quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left"
    )
