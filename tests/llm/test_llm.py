"""Each operator against a plain-Python version on rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shardfold.llm import bpe, fingerprints, line_rules, mixing, near_duplicates, personal_data, quality, repeated_passages
from shardfold.llm import url_filter, warc

DOCS = "doc_id bigint, text string, source string, lang string"
WORDS = [f"{a}{b}" for a in ("ba", "de", "fi", "go", "lu", "mer", "Ny", "é") for b in ("", "n", "sta", "rik", "lo")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: originals, exact and edited copies, NULLs, empty and repeated rows, and a long text."""
    texts = [prose(i, 60 + 5 * i) for i in range(12)]
    edited = texts[3].split()
    edited[10] = "changed"
    made = [*texts, texts[3], " ".join(edited), texts[0] + "\n" + texts[5], "", None, "one two", "a" * 3000, prose(99, 4000)]
    out = [(i, text, f"s{i % 3}", "en") for i, text in enumerate(made)]
    return [*out, out[3], (None, texts[1], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {i: shingles(text) for i, text, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id is not None} == set(group.items())
    kept = near_duplicates.first_of_groups(docs).collect()
    assert Counter(r.doc_id for r in kept) == Counter([*set(group.values()), None])


def test_copies_unlike_each_other_stay_with_their_text(spark):
    rng = random.Random(4)
    made = [(0, " ".join(f"w{i}" for i in range(190)))]
    for copy in range(1, 501):  # three words changed far apart leave 171 of 201 shingles shared with the text
        words = made[0][1].split()
        for at in rng.sample(range(5, 185, 5), 3):
            words[at] = f"x{copy}y{at}"
        made.append((copy, " ".join(words)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id bigint, text string"))
    assert Counter(r.component_id for r in found.collect()) == {0: 501}


def test_no_step_leaves_shuffle_files(spark, docs):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = {path.getName() for path in map(disk.getAllFiles().apply, range(disk.getAllFiles().size()))}
    near_duplicates.near_duplicate_groups(docs)
    after = {path.getName() for path in map(disk.getAllFiles().apply, range(disk.getAllFiles().size()))}
    left = {name.split("_")[1] for name in after - before if name.startswith("shuffle_")}
    assert len(left) < 5  # a task no longer needed may still write after its step has ended


def test_texts_are_picked_before_they_are_shuffled(spark):
    texts = spark.range(20_000).select(F.col("id").alias("entry"), F.lit("a text").alias("text"))
    wanted = texts.select("entry").where("entry % 50 = 0")
    picked = near_duplicates._picked(texts, wanted)
    assert picked.join(wanted, "entry").count() == 400
    assert picked.count() < 4000
    assert near_duplicates._picked(texts, wanted.where("false")).count() == 0


def test_pipeline_drops_copies_that_are_four_fifths_the_same(spark):
    words = [f"w{i}" for i in range(104)]
    ends = {1: 0, 2: 10, 3: 13}  # changed words at the end leave 100%, 82% and 77% of all shingles shared
    made = [(i, " ".join(words[: 104 - n] + [f"x{i}y{k}" for k in range(n)]), "s", "en") for i, n in ends.items()]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(made, DOCS), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_parts_of_a_text_are_cut_by_bytes(spark):
    text = "é" * 80 + prose(1, 60)
    frame = spark.createDataFrame([(text, [(1, 1, 7), (60, 90, 8)]), (text, [])], "text string, s array<struct<low: int, high: int, anchor: bigint>>")
    found = [r[0] for r in frame.select(repeated_passages._parts(F.col("text"), F.col("s"))).collect()]
    data = text.encode()
    assert [[(p.low, bytes(p.content), p.anchor) for p in parts] for parts in found] == [[(1, data[1:101], 7), (60, data[60:190], 8)], []]


def test_repeated_passages_match_a_scan_of_every_string(docs, rows):
    seen, want = set(), {}
    for doc_id, text in sorted({(i, t or "") for i, t, *_ in rows if i is not None}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[doc_id] = (int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = repeated_passages.remove_repeats(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == want


def test_shards_remember_the_strings_of_one_passage_only(monkeypatch):
    rng, remembered, repeats = random.Random(5), [], repeated_passages._repeats
    made = [(2 * i, 0, 0, rng.randbytes(150), i // 4) for i in range(80)]
    made = sorted([*made, (1000, 0, 7, made[36][3], 9)], key=lambda r: (r[4], r[0]))

    def watched(data, starts, known):
        remembered.append(len(known))
        return repeats(data, starts, known)

    monkeypatch.setattr(repeated_passages, "SHARD", 300)
    monkeypatch.setattr(repeated_passages, "_repeats", watched)
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["id", "text_hash", "low", "content", "anchor"])
    found = [tuple(r.values()) for b in repeated_passages._shard_rows(iter([batch])) for r in b.to_pylist()]
    assert found == [(1000, 0, 7, 57)]
    assert len(remembered) > 20 and max(remembered) <= 5 * 51


def test_suffix_array_and_common_prefixes():
    for text in (b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", bytes(random.Random(3).choices(b"ab", k=500)), b"x"):
        order = repeated_passages.suffix_array(np.frombuffer(text, np.uint8))
        assert list(order) == sorted(range(len(text)), key=lambda i: text[i:])
        common = repeated_passages.common_prefixes(np.frombuffer(text, np.uint8), order)
        assert [0, *(len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:]))] == list(common)


def test_bpe_is_the_tokenizers_own(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    found = docs.select("doc_id", "text", bpe.bpe(F.col("text"), path).alias("b")).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = own.encode(row.text or "", add_special_tokens=False).ids
        assert (row.b.ids, row.b.decoded) == (ids, own.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("part", ["the", "a", "!!!'s", "é", "漢字", "Σ1", "in<|endoftext|>g"])
def test_long_runs_join_exactly(part):
    encoder = bpe.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read())
    run = "".join(random.Random(5).choices([part, "ing", "er", "xq", "1"], k=900))
    want = encoder.whole.encode(run, add_special_tokens=False).ids
    assert [token for token, _, _ in bpe.encode_run(run, encoder._spans)] == want


def test_mixing_meets_targets(spark):
    rng = random.Random(1)
    sizes = [(i, rng.choice(["a", "b", None]), rng.randrange(0, 400)) for i in range(900)]
    sized = spark.createDataFrame([*sizes, sizes[0]], "doc_id bigint, source string, size bigint")
    weights = mixing.cycled_weights(sized)
    first, again = (sorted(map(str, mixing.copies_to_take(sized, weights).collect())) for _ in range(2))
    assert first == again
    taken = defaultdict(int)
    for r in mixing.copies_to_take(sized, weights).collect():
        taken[r.source, r.target] += r.size * r.copies * r.rows
        assert 0 <= r.copies <= 3
    assert len(taken) == 3 and all(abs(words - target) < 400 for (_, target), words in taken.items())


def test_line_rules_reject_depleted_documents(spark):
    shared = "this line is on every page of the host"
    rows = [(i, "h", f"{shared}\n" * 1 + prose(i, 60)) for i in range(30)] + [(99, "h", f"{shared} \n" + prose(5, 2) + "\n" + shared.upper()), (100, None, None)]
    found = line_rules.quality_rules(spark.createDataFrame(rows, "doc_id bigint, host string, text string"), least_docs=5)
    by_id = {r.doc_id: r for r in found.collect()}
    assert len(by_id) == 32 and by_id[3].kept and by_id[3].words_left == 60
    assert by_id[99].words_left == 2 and not by_id[99].kept and by_id[100].n_words == 0


def test_lines_are_judged_by_their_share_of_any_host(spark):
    rows = [(i, "small", ("read more on our pages\n" if i < 4 else "") + prose(i, 60)) for i in range(10)]
    rows += [(20 + i, "copies", prose(60 + i // 2, 60)) for i in range(4, 8)]
    rows += [(30 + i, "copies", prose(50, 60)) for i in range(3)]
    found = line_rules.quality_rules(spark.createDataFrame(rows, "doc_id bigint, host string, text string")).collect()
    gone = {r.doc_id: r.n_words - r.words_left for r in found if r.words_left < r.n_words}
    assert gone == {0: 5, 1: 5, 2: 5, 3: 5, 30: 60, 31: 60, 32: 60}


def test_rules_judge_the_text_left(spark):
    shared = "read more on our pages and subscribe to the letter today"
    refrain = "\n".join(["one two three four five"] * 6)
    # Made-up pages: 55 own words, 45 own words, and a page of which only repetitions are left.
    texts = {0: prose(1, 55), 1: prose(2, 45), 2: refrain + "\n" + prose(3, 21)}
    rows = [(i, "h", f"{shared}\n{text}") for i, text in texts.items()]
    tail = prose(4, 40)
    rows += [(10 + i, "h", f"{shared}\n{tail}\n{prose(20 + i, 60)}") for i in range(3)] + [(20, "h", f"{tail}\n{refrain}\n{refrain}")]
    found = {r.doc_id: r for r in line_rules.quality_rules(spark.createDataFrame(rows, "doc_id bigint, host string, text string")).collect()}
    assert {i: r.kept for i, r in found.items()} == {0: True, 1: False, 2: False, 10: True, 11: True, 12: True, 20: False}
    assert not found[1].base_failed and found[1].words_left == 45 and found[0].text_left == texts[0]


def test_repeated_windows(spark):
    texts = ["a b c a b c", "a a a a a", "a b c d", "x y z q x y z x y z", "", "a b"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = frame.select(line_rules.repeated_window_words(F.split("text", " "))).collect()
    assert [r[0] for r in found] == [6, 5, 0, 9, 0, 0]


def test_fingerprints(spark, rows):
    texts = [rows[i][1] for i in (3, 12, 13, 4, 15, 16)]
    frame = spark.createDataFrame([(rows[3][1], t) for t in texts], "a string, b string")
    a, b = fingerprints.fingerprint("a"), fingerprints.fingerprint("b")
    found = frame.select(fingerprints.likeness(a, b), fingerprints.containment(a, b), a == fingerprints.merged(a, a)).collect()
    assert found[0][:2] == found[1][:2] == (1.0, 1.0) and found[2][0] > 0.6
    assert [r[0] for r in found[3:]] == [0.0, 0.0, 0.0] and all(r[2] for r in found)


def test_quality_on_held_out_texts(spark):
    good = [(i, prose(i, 80), 1) for i in range(60)]
    bad = [(100 + i, " ".join(w.upper() + "!!" for w in prose(i, 80).split()), 0) for i in range(60)]
    frame = spark.createDataFrame([*good, *bad, (500, None, None), (501, "", None)], "doc_id bigint, text string, quality int")
    model = quality.train(frame, frame.where("doc_id % 3 <> 0"))
    found = frame.select("doc_id", "quality", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.quality) for r in found if r.quality is not None)
    assert all(0 <= r.s <= 1 for r in found)
    assert quality.train(frame.limit(0), frame.limit(0)).prior == 0.5


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    text = "mail bob.x@example.com or call +49 30 1234567, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"
    frame = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "12 apples @ noon")], "doc_id bigint, text string")
    model = personal_data.train(frame)
    found = {r.doc_id: r for r in frame.select("doc_id", personal_data.personal_spans(F.col("text"), model).alias("s"), personal_data.redacted(F.col("text"), model).alias("r")).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1].s if s.pattern] == [
        ("email", "bob.x@example.com"), ("phone", "+49 30 1234567"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"),
    ]
    assert found[1].r.startswith("mail <EMAIL> or call <PHONE>, card <CARD>, host <IP>")
    assert found[2].s == found[3].s == [] and found[2].r is None


def test_url_rules_and_model(spark):
    urls = ["http://A.example.NET/en/1?x", "https://b.net/z", "http://net", "http://x.org/fr/2#t", "nothing", None, "http://q.com/a"]
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(frame).collect()}
    assert [found[i].rule for i in range(7)] == ["example.net/en/", "net/", None, "org/fr/", None, None, None]
    assert (found[0].host, found[0].path, found[4].host, found[5].verdict) == ("a.example.net", "/en/1", "", "allow")
    assert url_filter.judge_urls(frame.limit(0)).count() == 0


def test_url_models_match_plain_counting(spark):
    taught = [("http://good.org/über/page", 2, 0), ("http://bad.net/buy", 0, 1), ("http://good.org/page", 1, 1), ("http://new.io/ü", 0, 0)]
    frame = spark.createDataFrame(taught, "url string, allowed bigint, blocked bigint")
    size = url_filter.CONTEXT
    after = [defaultdict(Counter), defaultdict(Counter)]
    for url, *times in taught:
        padded = url_filter.START * size + url
        for counts, n in zip(after, times):
            for i in range(size, len(padded) if n else 0):
                for back in range(size + 1):
                    counts[padded[i - back : i]][padded[i]] += n

    def ratio(run: str) -> float:
        p = [url_filter.UNSEEN] * 2
        for back in range(size + 1):
            for kind, counts in enumerate(after):
                seen = counts.get(run[size - back : size], Counter())
                kinds = max(len(seen), 1)
                p[kind] = (seen[run[size]] + kinds * p[kind]) / (seen.total() + kinds)
        return float(np.log(p[0]) - np.log(p[1]))

    found = {r.run: r.ratio / url_filter.SCALE for r in url_filter.log_ratios(frame).collect()}
    padded = [url_filter.START * size + url for url, *_ in taught]
    assert set(found) == {p[i - size : i + 1] for p in padded for i in range(size, len(p))}
    assert all(abs(value - ratio(run)) < 2e-6 for run, value in found.items())


def test_urls_without_a_rule_follow_those_they_resemble(spark):
    names = ["apple", "berry", "cedar", "daisy", "elder", "fennel"]
    urls = [f"http://{n}.org/fr/garden/{n}" for n in names] + [f"http://{n}.net/casino/{n}" for n in names]
    urls += ["http://grape.io/garden/grape", "http://grape.io/casino/grape"]
    found = url_filter.judge_urls(spark.createDataFrame([(u, "mine") for u in urls], "url string, ruled string"))
    assert found.columns == ["url", "ruled", "host", "path", "rule", "score", "verdict"]
    by_url = {r.url: r for r in found.collect()}
    assert (by_url[urls[-2]].verdict, by_url[urls[-1]].verdict) == ("allow", "block") and by_url[urls[0]].ruled == "mine"


def test_columns_named_like_inner_ones_stay(spark):
    rows = spark.createDataFrame(
        [(i, "s", prose(i, 60), "mine") for i in range(9)] + [(None, None, None, None)], "doc_id bigint, source string, text string, extra string"
    )
    for name in ("copies", "size", "unit", "row", "target"):
        named = rows.withColumnRenamed("extra", name)
        mixed = mixing.mix(named, mixing.cycled_weights(named))
        assert mixed.columns == named.columns and {r[name] for r in mixed.collect()} <= {"mine", None}
    named = rows.withColumnRenamed("source", "host").withColumnRenamed("extra", "shared_words")
    assert {r.shared_words for r in line_rules.quality_rules(named).collect()} == {"mine", None}


def test_arc_to_warc_round_trip(spark, tmp_path):
    bodies = {1: "<p>é\r\n\r\nWARC/1.1</p>\n", 2: "", 3: "<p>é\r\n\r\nWARC/1.1</p>\n", 4: "end\r\n", 5: ""}
    records = []
    for i, body in bodies.items():
        block = f"HTTP/1.1 200 OK\r\nX-Id: {i}\r\n\r\n{body}"
        records.append(f"http://example.com/{i} 192.0.2.1 20240229123456 text/html {len(block.encode())}\n{block}")
    frame = spark.createDataFrame([(r,) for r in records], "value string").coalesce(1)
    frame.write.option("compression", "gzip").text(str(tmp_path / "arc"))
    key = F.regexp_extract("http", r"X-Id: (\d+)", 1).cast("bigint")
    found = warc.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), key).collect()
    first = {body: min(i for i, b in bodies.items() if b == body) for body in bodies.values()}
    want = {(i, len(b.encode()), warc.digest(b.encode()), None if first[b] == i else first[b]) for i, b in bodies.items()}
    assert {(r.key, r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == want
    assert {r.date for r in found} == {"2024-02-29T12:34:56Z"}
