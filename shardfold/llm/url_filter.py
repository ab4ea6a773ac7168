"""Judge URLs by rules on host and path, and the rest by two character language models.

URLs that a rule allows or blocks train one Markov model each. A model predicts a character from up to
``CONTEXT`` characters before it and falls back smoothly to shorter contexts where it has seen little
(Witten-Bell). What the models know is a table with a row for every run of characters that occurs in
the URLs, so it grows with them and is joined like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.llm.words import ascii_lower
from shardfold.session import scratch_path

#: Characters before each one that the models look at, and what stands before a URL's first.
CONTEXT, START = 5, "\x02"
#: Probability of a character before anything was learnt: one of all code points.
UNSEEN = 1 / 0x110000
#: Log ratios are kept in whole millionths, so sums do not depend on their order.
SCALE = 1_000_000
#: (verdict, host, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """The host in lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the host or a parent domain of it, and the path."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name = F.when(fits, domain + start).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _runs(url: Column) -> Column:
    """One string per character: itself after the ``CONTEXT`` characters before it, A-Z in lower case."""
    def ending_at_each(characters: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(characters) - CONTEXT)
        return F.transform(places, lambda i: F.array_join(F.slice(characters, i, F.lit(CONTEXT + 1)), ""))

    characters = F.split(F.concat(F.lit(START * CONTEXT), ascii_lower(url)), "")
    # Inside a one-element array, so that the URL is split once and not again for every character.
    return F.get(F.transform(F.array(characters), ending_at_each), F.lit(0))


def _probability(orders: Column, kind: str) -> Column:
    """Probability of a run's last character, from its shortest context to its longest."""
    def longer(p: Column, order: Column) -> Column:
        kinds = F.greatest(order[f"{kind}_kinds"], F.lit(1))
        return (order[kind] + kinds * p) / (order[f"{kind}_total"] + kinds)

    return F.aggregate(orders, F.lit(UNSEEN), longer)


def log_ratios(urls: DataFrame) -> DataFrame:
    """(run, ratio) for every run in ``urls``: ln P(accepted) - ln P(rejected) of its last character, in millionths.

    ``urls`` has ``url`` (not empty) and how often it was ``allowed`` and ``blocked``; one that was neither teaches
    nothing, but its runs get their ratios. Each longer context adds to its counts the next shorter one's
    probability, weighted by how many different characters followed.
    """
    kinds = ("allowed", "blocked")
    runs = urls.select(*kinds, F.explode(_runs(F.col("url"))).alias("run"))
    runs = runs.groupBy("run").agg(*[F.sum(k).alias(k) for k in kinds]).checkpoint()
    ends = F.explode(F.array(*[F.substring("run", -n, n) for n in range(1, CONTEXT + 2)])).alias("part")
    seen = runs.select(*kinds, ends).groupBy("part").agg(*[F.sum(k).alias(k) for k in kinds])
    seen = seen.withColumn("context", F.substring("part", F.lit(1), F.length("part") - 1))
    followed = [(F.sum(k).alias(f"{k}_total"), F.count_if(F.col(k) > 0).alias(f"{k}_kinds")) for k in kinds]
    orders = seen.join(seen.groupBy("context").agg(*[c for pair in followed for c in pair]), "context").drop("context")
    counts = F.struct(F.length("part").alias("order"), *[c for c in orders.columns if c != "part"])
    found = runs.select("run", ends).join(orders, "part").groupBy("run").agg(F.sort_array(F.collect_list(counts)).alias("orders"))
    ratio = F.ln(_probability(F.col("orders"), "allowed")) - F.ln(_probability(F.col("orders"), "blocked"))
    return found.select("run", F.round(SCALE * ratio).cast("bigint").alias("ratio"))


def scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """(id, score) of ``urls`` (id, url): the mean log ratio over the URL's characters; above 0 it reads like an accepted one."""
    runs = urls.select("id", F.explode(_runs(F.col("url"))).alias("run"))
    return runs.join(ratios, "run").groupBy("id").agg((F.sum("ratio") / F.count("ratio") / SCALE).alias("score"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to each row's ``url``.

    Where no rule fits, the URL is allowed if its score reaches the threshold: the point equally many
    standard deviations from the mean scores of accepted and of rejected URLs. Without URLs of both
    kinds to learn from, all others are allowed; so are empty and NULL URLs that no rule fits. Repeated rows
    get the same verdict. Columns that have one of the five names already are replaced; all others stay as they are.
    """
    url = F.col("__page.url")
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("__page"))
    judged = judged.select("__page", F.md5(url).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    name, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", name.alias("rule"), ruled.alias("ruled"))
    urls = judged.where(F.length(url) > 0).groupBy("id").agg(
        F.any_value(url).alias("url"),
        F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked"),
    ).checkpoint()
    # From files, whose size is known, the planner can tell whether the ratios are small enough to broadcast.
    path = scratch_path(pages.sparkSession, "url-ratios")
    log_ratios(urls).write.parquet(path)
    scored = scores(urls, pages.sparkSession.read.parquet(path)).checkpoint()

    def spread(kind: str) -> list[Column]:
        n, value = F.col(kind), F.col("score")
        mean, square = F.sum(n * value) / F.nullif(F.sum(n), F.lit(0)), F.sum(n * value * value) / F.nullif(F.sum(n), F.lit(0))
        return [mean, F.sqrt(F.greatest(square - mean * mean, F.lit(0.0)))]

    a, da, r, dr = urls.join(scored, "id").agg(*spread("allowed"), *spread("blocked")).first()
    if a is None or r is None:
        threshold = float("-inf")
    else:
        threshold = (a * dr + r * da) / (da + dr) if da + dr else (a + r) / 2
    score = F.coalesce("score", F.lit(0.0))
    own = F.when((score >= threshold) | F.col("score").isNull(), "allow").otherwise("block")
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "score": score, "verdict": F.coalesce("ruled", own)}
    kept = [F.col(f"__page.`{c}`") for c in pages.columns if c.lower() not in added]
    return judged.join(scored, "id", "left").select(*kept, *[column.alias(name) for name, column in added.items()])


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
