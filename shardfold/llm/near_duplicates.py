"""Groups of near-duplicate documents by a chosen-path similarity join.

Documents with equal shingle sets are one entry from the start. Each of ``TREES`` independent trees
puts an entry into the node of one of its minwise shingles. A node of more than ``SMALL`` entries
branches: its own path decides which minwise shingle sends an entry further down. So unrelated
documents part quickly, while similar ones stay together in most trees.

Inside the nodes few pairs need comparing. First each entry is compared with its node's hub, the
one most like all others there; the links found join entries to groups. Nodes that branch do this too, as
copies of a text that are unlike each other may all part from it further down. Then every entry outside the
main group of the node in which its path ends is compared with the entries of other groups there. Paths end early where all
entries are in one group. A sketch of 64 bits turns down pairs that are far apart, and the full shingle sets decide all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

from shardfold.llm.shingles import distinct_by_text, mixed, shingle_hashes
from shardfold.session import checkpoint_root, scratch_path, stored_steps

TREES, DEPTH, SMALL = 12, 7, 16
#: Minwise shingles of an entry.
MINS = 64
#: Bits in which the sketches of two linked entries may differ; about 5 of 64 do at the least similarity,
#: and more only by chance, which has more room in small sets.
FAR, FAR_SMALL, SMALL_SET = 16, 24, 100
#: Most words of 64 bits in the table by which texts are picked before a shuffle.
MOST_WORDS = 1 << 20

_SET = (
    StructType().add("n", LongType()).add("d1", LongType()).add("d2", LongType())
    .add("bits", LongType()).add("mins", ArrayType(IntegerType()))
)  # what is known of a shingle set: size, digest, sketch and minwise shingles


def _minwise(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The least hash of each text in each of ``MINS`` classes; an empty class borrows from the next one."""
    empty = np.uint64(1 << 40)
    table = np.full(texts * MINS, empty, np.uint64)
    np.minimum.at(table, owner * MINS + (hashes & np.uint64(MINS - 1)).astype(np.int64), hashes >> np.uint64(32))
    own = table.reshape(texts, MINS)
    full = own.copy()
    for step in range(1, MINS):
        gaps = full == empty
        if not gaps.any():
            break
        other = np.roll(own, -step, axis=1)
        full = np.where(gaps & (other != empty), other + np.uint64(step << 33), full)
    return mixed(full)


@F.arrow_udf(_SET)
def shingle_set(texts: pa.Array) -> pa.Array:
    """Size, digest, sketch and minwise shingles of each text's set of five-word shingles."""
    parts = []
    for _, hashes, ends in shingle_hashes(texts):
        hashes, ends = distinct_by_text(hashes, ends)
        sizes = np.diff(ends)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        mins = _minwise(hashes, owner, len(sizes))
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (hashes, mixed(hashes))]
        bits = ((mins & np.uint64(1)) << np.arange(MINS, dtype=np.uint64)).sum(1, dtype=np.uint64)
        digests = [(x[ends[1:]] - x[ends[:-1]]).view(np.int64) for x in sums]
        parts.append((sizes.astype(np.int64), *digests, bits.view(np.int64), (mins >> np.uint64(32)).astype(np.uint32).view(np.int32)))
    columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0, np.int64)] * 4 + [np.zeros((0, MINS), np.int32)]
    mins = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * MINS), pa.array(columns[4].ravel()))
    return pa.StructArray.from_arrays([*map(pa.array, columns[:4]), mins], _SET.names)


@F.arrow_udf(ArrayType(LongType()))
def distinct_shingles(texts: pa.Array) -> pa.Array:
    """The hashes of each text's set of shingles."""
    parts = [distinct_by_text(hashes, ends) for _, hashes, ends in shingle_hashes(texts)]
    sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(ends) for _, ends in parts)])
    values = np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in parts)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(values))


def similar(least: int = 85) -> Column:
    """A function of two text columns: whether their shingle sets share ``least`` percent of their union."""

    @F.arrow_udf(BooleanType())
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), bool)
        for low in range(0, len(a), 128):
            one, other = (_sets(x[low : low + 128]) for x in (a, b))
            size = np.bincount(np.concatenate([one[1], other[1]]), minlength=len(a[low : low + 128]))
            owner, hashes = np.concatenate([one[1], other[1]]), np.concatenate([one[0], other[0]])
            order = np.lexsort((hashes, owner))
            owner, hashes = owner[order], hashes[order]
            twice = (owner[1:] == owner[:-1]) & (hashes[1:] == hashes[:-1])
            both = np.bincount(owner[1:][twice], minlength=len(size))
            out[low : low + 128] = (100 * both >= least * (size - both)) & (both > 0)
        return pa.array(out)

    return compared


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of some texts, and the text each belongs to."""
    hashes, owners = [], []
    for first, found, ends in shingle_hashes(texts):
        found, ends = distinct_by_text(found, ends)
        hashes.append(found)
        owners.append(first + np.repeat(np.arange(len(ends) - 1), np.diff(ends)))
    return np.concatenate(hashes), np.concatenate(owners)


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written and read again. Their size is then known, so joins with texts need no shuffle of all texts if it is small."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (a, b), the component being its smallest id.

    Alternates two steps that hang neighbours on the smallest one near them until nothing
    changes; the number of turns grows with the logarithm of the longest path.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        edges = edges.where("a <> b").distinct().checkpoint()
        now = tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (entry, component) after further ``links`` (a, b); entries in no group are one of their own.

    Only links between different groups count, so what is left to connect is small.
    """
    for end in "ab":
        own = groups.toDF(end, f"group_{end}")
        links = links.join(own, end, "left").withColumn(end, F.coalesce(f"group_{end}", end)).drop(f"group_{end}")
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    if links.isEmpty():
        return groups
    roots = connected(links).toDF("component", "root")
    every = groups.unionByName(roots.select(F.col("component").alias("entry"), "component")).distinct()
    return every.join(roots, "component", "left").select("entry", F.coalesce("root", "component").alias("component")).checkpoint()


def _held_together(rows: DataFrame, several: str = "size > 1") -> DataFrame:
    """``rows`` (node, entry, bits, component) of nodes with ``several`` entries, and their ``size``."""
    about = [F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")]
    sizes = rows.groupBy("node").agg(*about).where(several).select("node", "size")
    return rows.join(sizes, "node").checkpoint()


def _first_nodes(entries: DataFrame) -> DataFrame:
    """The nodes at the top of all trees; each entry is a component of its own."""
    first = F.posexplode(F.slice("mins", 1, TREES)).alias("tree", "shingle")
    rows = entries.select("entry", "bits", first)
    return _held_together(rows.select(F.xxhash64("tree", "shingle").alias("node"), "entry", "bits", F.col("entry").alias("component")))


def _nodes_below(first: DataFrame, entries: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes in which the trees end, and all nodes below the first ones.

    A node whose entries are in one of ``groups`` (entry, component) already has nothing left to find, and ends its path.
    """
    ended = below = None
    rows = first.drop("size", "component").join(groups, "entry", "left")
    rows = rows.select("node", "entry", "bits", F.coalesce("component", "entry").alias("component"))
    for level in range(DEPTH):
        sized = _held_together(rows, "low < high")
        if level:
            below = sized if below is None else below.unionByName(sized)
        small = sized if level == DEPTH - 1 else sized.where(F.col("size") <= SMALL)
        ended = small if ended is None else ended.unionByName(small)
        large = sized.where(F.col("size") > SMALL)
        if large.isEmpty():
            break
        chosen = F.get("mins", F.pmod("node", F.lit(MINS)).cast("int"))
        rows = large.drop("size").join(entries.select("entry", "mins"), "entry").withColumn("node", F.xxhash64("node", chosen)).drop("mins")
    return ended.select("node", "entry", "size"), sized.where("false") if below is None else below


def _to_hubs(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node's hub and its entries of other components.

    The hub is the smallest entry of a small node, and in a large one the entry closest to the common sketch,
    of which each bit is what most entries have. Edited copies of a text differ from each
    other more than from that text, whose sketch is the common one.
    """
    member = F.struct("entry", "component")
    small = nodes.where(F.col("size") <= SMALL).groupBy("node").agg(F.min(member).alias("hub"))
    large = nodes.where(F.col("size") > SMALL)
    votes = [F.sum(F.getbit("bits", F.lit(i)).cast("int") * 2 - 1).alias(f"v{i}") for i in range(MINS)]
    common = F.lit(0).cast("bigint")
    for i in range(MINS):
        bit = (1 << i) - (1 << 64 if i == 63 else 0)
        common = common.bitwiseOR(F.when(F.col(f"v{i}") > 0, F.lit(bit).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    sketches = large.groupBy("node").agg(*votes).select("node", common.alias("common"))
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("common"))).alias("apart")
    closest = large.join(sketches, "node").select("node", "entry", "component", apart).groupBy("node")
    hubs = small.unionByName(closest.agg(F.min_by(member, F.struct("apart", "entry")).alias("hub")))
    return nodes.join(hubs, "node").where("component <> hub.component").select("hub.entry", F.col("entry").alias("b")).toDF("a", "b")


def _near(pairs: DataFrame, entries: DataFrame, least: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sizes and sketches allow enough likeness, and how far ``apart`` the sketches are."""
    about = entries.select("entry", "n", "bits")
    a, b = (about.toDF(x, f"n_{x}", f"bits_{x}") for x in "ab")
    far = F.when(F.least("n_a", "n_b") < SMALL_SET, FAR_SMALL).otherwise(FAR)
    apart = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    close = (apart <= far) & (100 * F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b"))
    return _stored(pairs.distinct().join(a, "a").join(b, "b").where(close).select("a", "b", apart.alias("apart")), "near-pairs")


def _picked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``texts`` of all entries in ``wanted``, and of about a tenth of the others, without a shuffle of texts.

    Each wanted entry sets a bit in a table with eight bits for each of them, which is small enough for every task.
    A join with the entries themselves must follow.
    """
    words = min(MOST_WORDS, wanted.count() // 8 + 1)
    place = F.xxhash64("entry")
    word, bit = F.pmod(place, F.lit(words)).alias("word"), F.shiftrightunsigned(place, 58).cast("int").alias("bit")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    table = wanted.select(word, bit).groupBy("word").agg(F.bit_or(set_bit).alias("bits"))
    return texts.select("*", word, bit).join(F.broadcast(table), "word").where(F.getbit("bits", F.col("bit")) == 1).select(*texts.columns)


def _links(near: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Those of the pairs ``near`` (a, b) whose shingle sets are similar enough."""
    wanted = _picked(texts, near.select(F.explode(F.array("a", "b")).alias("entry")))
    held = near.select("a", "b").join(wanted.toDF("a", "text_a"), "a").join(wanted.toDF("b", "text_b"), "b")
    return held.where(similar(least)("text_a", "text_b")).select("a", "b").checkpoint()


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that ``groups`` (entry, component) don't hold together yet."""
    for end in "ab":
        pairs = pairs.join(groups.toDF(end, f"group_{end}"), end, "left")
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    return _stored(pairs.where(apart).select("a", "b"), "pairs-between-groups")


def _rare_pairs(members: DataFrame, entries: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) of different groups among ``members`` (entry, component, outside) that may be similar enough.

    Large nodes hold many versions of one text. With each set's shingles in order of rarity, two sets
    similar enough must share one so early that enough others can follow it; versions that are too
    far apart begin with shingles of their own. No similar pair is lost, and ``a`` is always an
    entry outside its node's main group.
    """
    held = _picked(texts, members).join(members, "entry").dropDuplicates(["entry"])
    shingles = held.select("entry", F.explode(distinct_shingles("text")).alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"))
    ranked = shingles.join(counts.where("sets > 1"), "shingle").groupBy("entry").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared")
    )
    sized = ranked.join(entries.select("entry", "n"), "entry").join(members, "entry")
    own = F.col("n") - F.size("shared")  # shingles no other set has come first
    early = F.floor((100 - least) * F.col("n") / 100) + 1 - own
    placed = sized.where(early > 0).select(
        "entry", "component", "outside", "n", own.alias("own"), F.posexplode(F.slice("shared", F.lit(1), early.cast("int"))).alias("at", "s")
    ).select("entry", "component", "outside", "n", (F.col("own") + F.col("at")).alias("before"), F.col("s.shingle").alias("shingle"))
    placed = placed.checkpoint()
    a, b = (placed.toDF(*(f"{name}_{x}" for name in placed.columns[:-1]), "shingle") for x in "ab")
    room = F.least(F.col("n_a") - F.col("before_a"), F.col("n_b") - F.col("before_b"))
    enough = (100 + least) * room >= least * (F.col("n_a") + F.col("n_b"))
    found = a.where("outside_a").join(b, "shingle").where((F.col("component_a") != F.col("component_b")) & enough)
    return found.select(F.col("entry_a").alias("a"), F.col("entry_b").alias("b"))


def near_duplicate_groups(docs: DataFrame, least: int = 85) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of five-word shingles share ``least`` percent of their union; a
    component has every document that links lead to, and is named by its smallest id. Texts
    without words are linked with nothing. Rows without an id are grouped with no others.
    """
    checkpoint_root(docs.sparkSession)
    with stored_steps(docs.sparkSession):
        known, entries, groups = _grouped(docs, least)
    own = ["n", "d1", "d2"]
    named = entries.select(*own, "entry").join(groups, "entry", "left")
    named = named.select(*own, F.coalesce("component", "entry").alias("component"))
    found = known.select("doc_id", *own).join(named, own, "left")
    alone = F.col("doc_id").isNull() | (F.col("n") == 0)
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
    )


def _grouped(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What is known of each document's shingle set, the different sets as entries, and the groups (entry, component) of these."""
    known = docs.select("doc_id", shingle_set("text").alias("s")).select("doc_id", "s.*").checkpoint()
    own = ["n", "d1", "d2"]
    entries = known.where("n > 0 and doc_id is not null").groupBy(*own).agg(
        F.min("doc_id").alias("entry"), F.first("bits").alias("bits"), F.first("mins").alias("mins")
    ).checkpoint()
    texts = docs.select(F.col("doc_id").alias("entry"), "text").where("entry is not null")
    first = _first_nodes(entries)
    # Each entry is compared with the likeliest of its hubs first; most of the others are then in its group already.
    to_hubs = _near(_to_hubs(first), entries, least)
    likeliest = to_hubs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a"))
    links = _links(_stored(likeliest, "likeliest-hubs"), texts, least)
    groups = connected(links).withColumnRenamed("id", "entry")
    nodes, below = _nodes_below(first, entries, groups)
    others = to_hubs.select("a", "b").unionByName(_near(_to_hubs(below), entries, least).select("a", "b")).distinct()
    groups = _joined_groups(groups, _links(_between_groups(others, groups), texts, least))
    grouped = nodes.join(groups, "entry", "left")
    grouped = grouped.select("node", "entry", "size", F.coalesce("component", "entry").alias("component")).checkpoint()
    sizes = grouped.groupBy("node", "component").agg(F.count(F.lit(1)).alias("members"))
    main = sizes.groupBy("node").agg(
        F.max_by("component", F.struct("members", "component")).alias("main"), F.count("members").alias("groups")
    )
    mixed_nodes = grouped.join(main.where("groups > 1"), "node").checkpoint()
    few = mixed_nodes.where(F.col("size") <= SMALL)
    outside = few.where("component <> main").select("node", F.col("entry").alias("a"), F.col("component").alias("group_a"))
    across = outside.join(few, "node").where("group_a <> component").select("a", F.col("entry").alias("b"))
    many = mixed_nodes.where(F.col("size") > SMALL).groupBy("entry").agg(
        F.first("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside")
    )
    many = _stored(many, "large-nodes")
    pairs = across.unionByName(_rare_pairs(many, entries, texts, least)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return known, entries, _joined_groups(groups, _links(_near(pairs, entries, least), texts, least))


def first_of_groups(docs: DataFrame, least: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; rows without an id stay."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), least)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    if repeated.isEmpty():
        return kept
    same = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return same.unionByName(kept.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
    return near_duplicate_groups(docs).select("*", kept)
