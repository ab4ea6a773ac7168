"""Find personal data: patterns first, then a skip-chain conditional random field over the rest.

Words with a digit or an ``@`` are the nodes of a graph. Neighbours in the text are linked, and so
are equal or similar words however far apart, so what a document calls a phone number in one place
counts as one in another. Loopy message passing gives each word the chance of each label; words
that the patterns missed but the field is sure of are added to the patterns' finds. Words without
a digit or ``@`` are never personal data here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0: none of them
SPANS = ArrayType(
    StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("pattern", BooleanType())
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NODE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of what the patterns find, from left to right for each kind."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _EMAIL.match(text, start)):
            done = match.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0])]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _traits(word: str, joined: bool) -> int:
    """What the field sees of a word, a bit for each trait."""
    digits = _NOT_DIGIT.sub("", word)
    dotted = word.strip(".,;:()").split(".")
    signs = (
        "@" in word,
        bool(_EMAIL.search(word)) if "@" in word else False,
        "+" in word,
        "-" in word,
        len(dotted) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in dotted),
        any(c.isalpha() for c in word),
        len(digits) >= 4,
        len(digits) >= 10,
        len(digits) >= 14,
        len(digits) > 19,
        14 <= len(digits) <= 19 and luhn(digits),
        joined,
    )
    return sum(1 << i for i, sign in enumerate(signs) if sign)


TRAITS = 12


@dataclass
class Graph:
    """Words of one or more texts with their traits and pattern labels, and the links between them."""

    spans: list
    traits: list
    labels: list
    near: list
    alike: list

    def add(self, text: str) -> list[tuple[int, int, int]]:
        """Add the words of ``text``; returns its pattern spans."""
        known = pattern_spans(text)
        last_like: dict[str, int] = {}
        end_before, first = -2, 0
        for match in _NODE.finditer(text):
            start, end = match.span()
            node, word = len(self.traits), match[0]
            while first < len(known) and known[first][2] <= start and known[first][0] <= start:
                first += 1
            label = next((k + 1 for a, k, b in known[first : first + 8] if a < end and start < b), 0)
            self.spans.append((start, end))
            self.traits.append(_traits(word, start - end_before == 1))
            self.labels.append(label)
            if start - end_before == 1:
                self.near.append((node - 1, node))
            digits = _NOT_DIGIT.sub("", word)
            like = digits if len(digits) >= 6 else word.strip(".,;:()<>[]\"'!?").lower()
            if like in last_like:
                self.alike.append((last_like[like], node))
            last_like[like] = node
            end_before = end
        return known


@dataclass
class FieldModel:
    """``chance``: per combination of traits, the chance of each label; ``near`` and ``alike``: what a link adds."""

    chance: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    @staticmethod
    def fit(traits: np.ndarray, near: np.ndarray, alike: np.ndarray, steps: int = 400) -> FieldModel:
        """Learn from counts: of labels by traits, and of label pairs by kind of link."""
        codes = np.arange(1 << TRAITS)
        bits = np.hstack([(codes[:, None] >> np.arange(TRAITS)) & 1, np.ones((len(codes), 1), int)]).astype(float)
        weights = np.zeros((TRAITS + 1, LABELS))
        seen = traits.sum(1) > 0
        rows, counts = bits[seen], traits[seen]
        total = max(1.0, counts.sum())
        for _ in range(steps):
            guess = _normal(rows @ weights)
            weights += 4 * (rows.T @ (counts - counts.sum(1, keepdims=True) * guess) / total - 1e-5 * weights)
        return FieldModel(_normal(bits @ weights), _attraction(near), _attraction(alike))

    def marginals(self, graph: Graph, rounds: int = 6) -> np.ndarray:
        """Chance of each label for each word, after ``rounds`` of messages along the links."""
        own = np.log(self.chance[np.array(graph.traits, int)] + 1e-9)
        given = np.array(graph.labels, int)
        own[given > 0] = -9.0
        own[given > 0, given[given > 0]] = 0.0
        pairs = np.array(graph.near + graph.alike, int).reshape(-1, 2)
        pull = np.concatenate([np.repeat(self.near[None], len(graph.near), 0), np.repeat(self.alike[None], len(graph.alike), 0)])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        pull = np.concatenate([pull, pull.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), LABELS))
        for _ in range(rounds if len(pairs) else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = _normal(belief[source] - messages[back])
            messages = np.log(np.einsum("el,elk->ek", sent, pull) + 1e-9)
        np.add.at(own, target, messages)
        return _normal(own)


def _normal(logs: np.ndarray) -> np.ndarray:
    x = np.exp(logs - logs.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _attraction(pairs: np.ndarray) -> np.ndarray:
    """How much more often two linked words have these labels than if they had them by chance."""
    both = pairs + pairs.T + 0.5
    alone = both.sum(0) / both.sum()
    return both / both.sum() / np.outer(alone, alone)


def find_spans(texts: list[str], model: FieldModel, sure: float = 0.95) -> list[list[tuple[int, int, int, bool]]]:
    """Per text (start, place in KINDS, end, whether a pattern found it), in order."""
    graph, owners, known = Graph([], [], [], [], []), [], []
    for i, text in enumerate(texts):
        known.append([(*span, True) for span in graph.add(text)])
        owners += [i] * (len(graph.traits) - len(owners))
    if owners:
        chances = model.marginals(graph)
        best = chances.argmax(1)
        for node in np.flatnonzero((best > 0) & (chances.max(1) >= sure) & (np.array(graph.labels) == 0)):
            start, end = graph.spans[node]
            word = texts[owners[node]][start:end]
            start += len(word) - len(word.lstrip(".,;:()<>[]\"'!?*#$%&"))
            end -= len(word) - len(word.rstrip(".,;:()<>[]\"'!?*#$%&"))
            known[owners[node]].append((start, int(best[node]) - 1, end, False))
    return [sorted(spans) for spans in known]


def train(docs: DataFrame, most_examples: int = 5000) -> FieldModel:
    """Learn the field from what the patterns find in up to ``most_examples`` documents, picked by a hash of their id."""
    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most_examples)

    @F.arrow_udf(ArrayType(IntegerType()))
    def counted(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.fill_null("").to_pylist():
            graph = Graph([], [], [], [], [])
            graph.add(text)
            label = graph.labels
            own = [t * LABELS + y for t, y in zip(graph.traits, label)]
            for place, links in enumerate((graph.near, graph.alike)):
                own += [((1 << TRAITS) + place * LABELS + label[a]) * LABELS + label[b] for a, b in links]
            out.append(own)
        return pa.array(out, pa.list_(pa.int32()))

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.explode(counted("text")).alias("cell"))
    table = np.zeros(((1 << TRAITS) + 2 * LABELS, LABELS))
    for cell, n in found.groupBy("cell").count().collect():
        table[cell // LABELS, cell % LABELS] = n
    size = 1 << TRAITS
    return FieldModel.fit(table[:size], table[size : size + LABELS], table[size + LABELS :])


def _searched(texts: pa.Array, model: FieldModel):
    """Places, texts and spans of those texts that have a digit or an ``@``, some texts at a time."""
    where = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), "[0-9@]").to_numpy(zero_copy_only=False))
    for low in range(0, len(where), 256):
        part = where[low : low + 256]
        words = texts.take(pa.array(part)).to_pylist()
        yield from zip(part, words, find_spans(words, model))


def personal_spans(text: Column, model: FieldModel) -> Column:
    """Array of (kind, start, end, pattern) in code points, end exclusive; NULL and empty texts have none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        out = [[]] * len(texts)
        for i, _, found in _searched(texts, model):
            out[i] = [{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for a, k, b, p in found]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]
        return pa.array(out, pa.list_(pa.struct(fields)))

    return spans(text)


def redacted(text: Column, model: FieldModel) -> Column:
    """``text`` with each find replaced by its kind in capitals between angle brackets; NULL stays NULL."""

    @F.arrow_udf(StringType())
    def replaced(texts: pa.Array) -> pa.Array:
        changed = {}
        for i, text, found in _searched(texts, model):
            parts, done = [], 0
            for start, kind, end, _ in found:
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
                done = max(done, end)
            if found:
                changed[int(i)] = "".join([*parts, text[done:]])
        if not changed:
            return texts
        mask = np.zeros(len(texts), bool)
        mask[list(changed)] = True
        return pc.replace_with_mask(texts, pa.array(mask), pa.array([changed[i] for i in sorted(changed)], texts.type))

    return replaced(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), train(docs)).alias("found"))
    patterns = F.filter("found", lambda s: s["pattern"])
    counts = [_of_kind(patterns, kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(_listed(patterns), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("found")).alias("spans"))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
