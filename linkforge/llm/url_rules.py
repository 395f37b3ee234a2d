"""Judge URLs by stated rules and by token combinations mined from labels.

A stated rule names a host with its subdomains and the start of a path.  URLs that
none fits are judged by association rules: FP-growth finds combinations of URL
tokens that labelled pages share, and a combination that mostly occurs on toxic
pages blocks every URL that has all its tokens.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.llm.common import columns_named, read_table
from linkforge.session import written

# Rules as host and path, with the verdict.
STATED_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Share of labelled pages that must have a combination, and share of those that must be toxic.
LEAST_SUPPORT = 0.002
# Fewer pages than this prove nothing, however small the table.
LEAST_PAGES = 5
LEAST_CONFIDENCE = 0.6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# No URL token has a blank at its start.
TOXIC = " toxic"


def url_host(url: F.Column) -> F.Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: F.Column) -> F.Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str]) -> F.Column:
    """The longest of ``rules`` that fits the columns ``host`` and ``path``, else null."""
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        best = F.when(fits, F.lit(rule)).otherwise(best)
    return best


def url_tokens(url: F.Column, host: F.Column, path: F.Column) -> F.Column:
    """Distinct tokens: each part of the host, of the path and of the query, marked by where it stands."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    marked = [("host:", host, r"\."), ("path:", path, r"[/._-]"), ("query:", query, "&")]
    parts = [
        F.transform(F.filter(F.split(text, by), lambda t: t != ""), lambda t, m=mark: F.concat(F.lit(m), t))
        for mark, text, by in marked
    ]
    return F.coalesce(F.array_distinct(F.concat(*parts)), F.array().cast("array<string>"))


def mine_rules(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Combinations of tokens that stand for toxic pages: ``tokens, confidence, support``.

    ``pages`` has ``page_id`` and ``tokens``; ``labels`` has ``page_id`` and ``toxic``.  A page counts as toxic if any of its labels says so.
    """
    labelled = labels.filter("toxic is not null").groupBy("page_id").agg(F.max("toxic").alias("toxic"))
    baskets = pages.join(written(labelled, "page-labels"), "page_id").select(
        F.when(F.col("toxic") == 1, F.array_append("tokens", TOXIC)).otherwise(F.col("tokens")).alias("items")
    )
    baskets = written(baskets, "baskets")
    empty = "tokens array<string>, confidence double, support double"
    size = baskets.count()
    if size < LEAST_PAGES:
        return pages.sparkSession.createDataFrame([], empty)
    model = FPGrowth(minSupport=max(LEAST_SUPPORT, LEAST_PAGES / size), minConfidence=LEAST_CONFIDENCE).fit(baskets)
    found = model.associationRules.filter(F.array_contains("consequent", TOXIC))
    return written(found.select(F.col("antecedent").alias("tokens"), "confidence", "support"), "url-rules")


def blocked_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` of ``pages`` (``url, tokens``) with all tokens of any mined rule.

    The rules are indexed by the one of their tokens that the fewest rules have.
    """
    numbered = rules.select(F.monotonically_increasing_id().alias("rule"), "tokens")
    entries = numbered.select("rule", F.col("tokens").alias("needed"), F.explode("tokens").alias("token"))
    common = entries.groupBy("token").agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy("rule").orderBy("n", "token"))
    index = written(entries.join(common, "token").withColumn("place", first).filter("place = 1").select("token", "needed"), "rule-index")
    urls = pages.select("url", "tokens", F.explode("tokens").alias("token"))
    hits = urls.join(index, "token").filter(F.size(F.array_except("needed", "tokens")) == 0)
    return hits.select("url").distinct()


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = STATED_RULES) -> DataFrame:
    """Allow or block the URL of every row of ``pages``.

    Returns ``page_id, host, path, rule, verdict``.  The longest stated rule that
    fits decides and is named; without one, mined rules block or the URL is allowed.
    A URL that is null or has no ``://`` has an empty host and path and is allowed.
    """
    parsed = columns_named(pages, ["page_id", "url"]).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    parsed = parsed.withColumn("rule", fitting_rule(rules))
    tokens = parsed.withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    mined = mine_rules(tokens.select("page_id", "tokens"), columns_named(labels, ["page_id", "toxic"]))
    blocked = written(blocked_urls(tokens.filter("rule is null"), mined), "blocked-urls").withColumn("blocked", F.lit(True))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    mined_verdict = F.when(F.col("blocked"), "block").otherwise("allow")
    return parsed.join(blocked, "url", "left").select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), mined_verdict).otherwise(verdicts[F.col("rule")]).alias("verdict")
    )


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, toxic`` of the pages whose document has a label.

    The number that ends a URL's path names the document the page shows.
    """
    document = F.expr("try_cast(regexp_extract(path, '/([0-9]+)$', 1) as long)")
    shown = columns_named(pages, ["page_id", "url"]).select("page_id", url_path(F.col("url")).alias("path"))
    return shown.select("page_id", document.alias("doc_id")).join(columns_named(labels, ["doc_id", "toxic"]), "doc_id").drop("doc_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages``, with rules mined from the ``labels`` of the documents they show."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, page_labels(pages, read_table(spark, tables_dir, "labels")))
