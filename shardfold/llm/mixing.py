"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source words`` times, a number that has to
become whole. Documents are paired, and words are moved at random from one to the other until one
of the two is settled. Each move keeps the expected copies of both documents and the words taken
from the source exactly. Larger documents are settled first, so a source misses its target by
little more than a small document.

The pairing runs as a reduction tree: documents of a source are hashed into blocks of about
``BLOCK`` documents, each block is folded inside one row, and only its one open document goes to
the next level. A source that holds most of the corpus simply has more blocks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.llm.words import word_total
from shardfold.operators.ordering import global_position
from shardfold.session import checkpoint_root

BLOCK = 64
MOST_COPIES = 3


def _unit(*parts: Column | str) -> Column:
    """A number in [0, 1) fixed by ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words each source should give.

    ``sources`` has one row per source with ``source_size`` and a whole ``weight``. The targets sum
    to the words of all sources, in proportion to the weights; a target stops at ``most_copies``
    times its source's size and the excess is shared again by weight. Sums are of whole numbers,
    so reruns agree.
    """
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    rate = Fraction(total or 0, weights or 1)
    most = F.col("source_size") * most_copies
    while True:
        full = F.col("weight") * F.lit(float(rate)) >= most
        capped, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        after = Fraction((total or 0) - (capped or 0), free) if free else rate
        if after <= rate:
            break
        rate = after
    share = F.col("weight") * F.lit(float(rate))
    return sources.withColumn("target", F.least(share, most.cast("double")))


def _settle(seed: int, most_copies: int) -> tuple[Column, object]:
    """Start value and step of the fold over a block: settled documents, and the one still open.

    An item is a document with its ``words`` and the ``copies`` expected of it, any number from 0 to
    ``most_copies``. The open document moves up or down to the next whole number, and the next one
    of the block gives or takes the words; if that one reaches a limit first, it is settled instead.
    """
    item = "struct<words:double,doc_id:bigint,size:bigint,copies:double>"
    start = F.struct(
        F.array().cast("array<struct<doc_id:bigint,size:bigint,copies:int>>").alias("settled"),
        F.lit(None).cast(item).alias("open"),
    )

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        below = F.floor(a["copies"])
        a_up, b_down = (below + 1 - a["copies"]) * a["words"], b["copies"] * b["words"]
        a_down, b_up = (a["copies"] - below) * a["words"], (most_copies - b["copies"]) * b["words"]
        gain, loss = F.least(a_up, b_down), F.least(a_down, b_up)
        up = _unit(F.lit(seed), a["doc_id"], a["size"], b["doc_id"], b["size"]) * (gain + loss) < loss
        a_ends = F.when(up, a_up <= b_down).otherwise(a_down <= b_up)
        whole = F.when(a_ends, below + up.cast("int")).otherwise(F.when(up, 0).otherwise(most_copies)).cast("int")
        ended, still = F.when(a_ends, a).otherwise(b), F.when(a_ends, b).otherwise(a)
        rest = (a["copies"] * a["words"] + b["copies"] * b["words"] - whole * ended["words"]) / still["words"]
        done = F.struct(ended["doc_id"].alias("doc_id"), ended["size"].alias("size"), whole.alias("copies"))
        left = F.struct(
            still["words"].alias("words"),
            still["doc_id"].alias("doc_id"),
            still["size"].alias("size"),
            F.greatest(F.lit(0.0), F.least(F.lit(float(most_copies)), rest)).alias("copies"),
        )
        moved = F.struct(F.concat(state["settled"], F.array(done)).alias("settled"), left.alias("open"))
        return F.when(a.isNull(), F.struct(state["settled"].alias("settled"), b.alias("open"))).otherwise(moved)

    return start, step


def copies_to_take(docs: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words; ``weights`` has ``source`` and a whole
    ``weight`` for each source. Returns one row per distinct (doc_id, source, size) with ``rows``
    (how many input rows it stands for; they share one decision), ``source_size``, ``target`` and
    ``copies``. Documents without words are taken once. NULL is a source and an id like any other.
    """
    checkpoint_root(docs.sparkSession)
    units = docs.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("units")
    )
    known = weights.withColumnRenamed("source", "known")
    sources = sizes.join(known, F.col("source").eqNullSafe(F.col("known"))).drop("known").checkpoint()
    targets = source_targets(sources, most_copies).withColumnRenamed("source", "of")
    planned = units.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        *units.columns, "source_size", "target", "units", (F.col("target") / F.col("source_size")).alias("copies")
    )

    most_units = sources.agg(F.max("units")).first()[0] or 0
    blocks = F.ceil(F.col("units") / BLOCK)
    level = planned.where("size > 0").select(
        "source",
        blocks.alias("blocks"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), blocks).alias("block"),
        F.struct((F.col("size") * F.col("rows")).cast("double").alias("words"), "doc_id", "size", "copies").alias("item"),
    )
    start, step = _settle(seed, most_copies)
    settled = []
    while True:
        folded = (
            level.groupBy("source", "blocks", "block")
            .agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
            .select("source", "blocks", "block", F.aggregate("items", start, step).alias("state"))
            .checkpoint()
        )
        settled.append(folded.select("source", F.inline("state.settled")))
        if most_units <= BLOCK:
            break
        most_units = -(-most_units // BLOCK)
        fewer = F.ceil(F.col("blocks") / BLOCK)
        level = folded.select("source", fewer.alias("blocks"), F.pmod("block", fewer).alias("block"), F.col("state.open").alias("item"))
    last = F.col("state.open")
    drawn = F.floor(last["copies"] + _unit(F.lit(seed), last["doc_id"], last["size"])).cast("int")
    ends = folded.select("source", last["doc_id"].alias("doc_id"), last["size"].alias("size"), drawn.alias("copies"))
    for part in settled:
        ends = ends.unionByName(part)
    ends = ends.toDF("x_source", "x_doc_id", "x_size", "taken_copies")
    same = (
        F.col("doc_id").eqNullSafe(F.col("x_doc_id"))
        & F.col("source").eqNullSafe(F.col("x_source"))
        & (F.col("size") == F.col("x_size"))
    )
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("taken_copies"))
    return planned.join(ends, same, "left").select(
        "doc_id", "source", "size", "rows", "source_size", "target", copies.alias("copies")
    )


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the distinct values of ``source``, in code point order with NULL last, the weights of ``cycle`` in turn."""
    placed = global_position(sources.select("source").distinct(), [F.col("source").asc_nulls_last()])
    turn = F.pmod(F.col("pos") - 1, F.lit(len(cycle))).cast("int")
    return placed.select("source", F.get(F.array(*map(F.lit, cycle)), turn).cast("bigint").alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns, whatever their names.

    Repeated rows are taken equally often. An empty or NULL text has no words and is taken once.
    """
    unit = F.struct("doc_id", "source", word_total(F.col("text")).alias("size")).alias("unit")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), unit)
    taken = copies_to_take(rows.select("unit.*"), weights, most_copies, seed).where("copies > 0")
    taken = taken.select(F.struct("doc_id", "source", "size").alias("taken"), "copies")
    again = rows.join(taken, F.col("unit").eqNullSafe(F.col("taken")))
    return again.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its words and how many of them a 5:2:1 mix of the sources takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select("doc_id", "source", word_total(F.col("text")).alias("size"))
    taken = copies_to_take(sized, cycled_weights(docs))
    repeated = taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return repeated.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
