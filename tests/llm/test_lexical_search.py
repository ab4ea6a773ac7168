"""Ranked search against SQL over whole tables, and in small blocks."""

from __future__ import annotations

from pathlib import Path

import pytest

from shardfold.llm import lexical_search
from tests.conftest import assert_same_rows, data_root

SQL = (Path(lexical_search.__file__).parent / "sql" / "ranked_documents.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_ranks_match_sql(spark, folder):
    root = str(data_root() / folder)
    assert_same_rows(lexical_search.benchmark_documents(spark, root), root, SQL)


def test_small_blocks_give_the_same(spark, sf001, monkeypatch):
    want = sorted(map(tuple, lexical_search.benchmark_documents(spark, sf001).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK", 300)
    monkeypatch.setattr(lexical_search, "SCORES", 500)
    assert sorted(map(tuple, lexical_search.benchmark_documents(spark, sf001).collect())) == want


def test_odd_rows(spark):
    texts = ["Apple, pear", "APPLE-apple", "snapple", None, "", "é漢 é漢", "apple pear", "pear " * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "apple pear"), (0, texts[0])], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "1 as n", "'x' as item_id", "2 as score")
    items = spark.createDataFrame([(1, "apple"), (2, "É é漢!"), (3, None), (None, "pear"), (1, "pear"), (4, "absent")], "item_id bigint, text string")
    found = lexical_search.ranked_documents(docs, items).collect()
    ranks = {i: [r.doc_id for r in sorted(found, key=lambda r: r.rank) if r.item_id == i] for i in (1, 2, 3, None, 4)}
    assert ranks[1][:4] == [0, 0, 6, None] and set(ranks[1]) == {0, 6, None, 1, 7}
    assert ranks[2] == [5] and ranks[3] == ranks[4] == [] and len(ranks[None]) == 5
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
