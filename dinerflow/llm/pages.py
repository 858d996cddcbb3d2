"""URL filter: allow and block rules, and learned path templates for the rest.

Rules decide the urls they fit.  The other urls are judged by a tree of path
templates per host.  Path segments that vary (no value holds a fair share of
its branch) become wildcards, so ``/en/123`` and ``/en/77`` share ``/en/*``.
Labelled pages give each template its share of bad ones; where there are no labels,
the pages' own texts and host names give them.  A branch whose share doesn't differ significantly from its parent's merges with it; others are
smoothed towards the parent.  Templates that are mostly bad are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.session import materialize, read_table

ALLOW, BLOCK = "allow", "block"

#: (host and path prefix, verdict); a rule covers the host and its subdomains.
RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)

#: Words that hosts of spam, gambling, adult and advertising pages have in their names.
SPAM_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "loan", "loans", "payday", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits a url, as a struct of rule and verdict, or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        inside = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(inside & path.startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def page_evidence(host: Column, html: Column, most: float = 0.1) -> Column:
    """What a page itself says of its quality: 1 bad, 0 good, null if it has no text.

    A page is bad if its host's name has one of ``SPAM_WORDS``, or if more than the
    share ``most`` of the words in its text carry strings of symbols."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    words = F.regexp_count(text, F.lit(r"\S+"))
    noisy = F.regexp_count(text, F.lit(r"[#*%&$@^~|=+]{3,}"))
    spam = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, SPAM_WORDS)))
    return F.when(spam, 1).when(words > 0, (noisy > most * words).cast("int"))


def _depth(urls: DataFrame, pages: int) -> int:
    """How many path segments at least ``pages`` urls of some host have."""
    lengths = urls.groupBy("host", F.size("segments").alias("length")).agg(F.count("*").alias("n"))
    longer = lengths.withColumn("n", F.sum("n").over(Window.partitionBy("host").orderBy(F.desc("length"))))
    return longer.where(F.col("n") >= pages).agg(F.max("length")).first()[0] or 1


def _template_levels(urls: DataFrame, share: float, pages: int) -> tuple[DataFrame, int]:
    """Add ``node0`` (the host) to ``node<depth>``: the url's template after each
    path segment, and return the depth.  A segment stays literal if it holds at least
    ``share`` of its branch and ``pages`` pages.  Levels end where no host has
    ``pages`` urls with further segments."""
    path = F.regexp_replace("path", "^/|/$", "")
    urls = materialize(urls.withColumns({"segments": F.split(path, "/"), "node0": F.col("host")}), "url_segments")
    depth = _depth(urls, pages)
    for level in range(depth):
        node, segment = f"node{level}", F.get("segments", F.lit(level))
        urls = urls.withColumn("segment", segment)
        children = urls.where("segment is not null").groupBy(node, "segment").agg(F.count("*").alias("n"))
        totals = children.groupBy(node).agg(F.sum("n").alias("total"))
        literal = children.join(totals, node).where((F.col("n") >= share * F.col("total")) & (F.col("n") >= pages)).select(node, "segment", F.lit(True).alias("literal"))
        literal = materialize(literal, f"url_branches_{level}")
        step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise("*")))
        urls = urls.join(literal, [node, "segment"], "left").withColumn(f"node{level + 1}", F.concat(node, step)).drop("literal", "segment")
        if level % 4 == 3:  # keeps the plan short
            urls = materialize(urls, f"url_levels_{level}")
    return urls.drop("segments"), depth


def template_purity(urls: DataFrame, depth: int, smoothing: float = 5.0, z: float = 2.0) -> DataFrame:
    """The smoothed share of bad pages of every template: ``node<depth>``, ``bad``.

    ``urls`` has the template levels and ``label`` (1 bad, 0 good, or null).
    From the host downwards, a branch within ``z`` standard errors of its
    parent takes the parent's share; others are smoothed by ``smoothing``
    pages at the parent's share.  Hosts are smoothed towards the whole table."""
    nodes = [f"node{i}" for i in range(depth + 1)]
    leaves = urls.groupBy(*nodes).agg(F.count("label").alias("n"), F.sum("label").alias("k"))
    leaves = materialize(leaves.withColumn("k", F.coalesce("k", F.lit(0))), "url_templates")
    overall = leaves.agg((F.sum("k") + 1) / (F.sum("n") + 2)).first()[0]
    leaves = leaves.withColumn("bad", F.lit(0.5 if overall is None else overall))
    for level, node in enumerate(nodes):
        counts = leaves.groupBy(node).agg(F.sum("n").alias("node_n"), F.sum("k").alias("node_k"))
        parent, n, k = F.col("bad"), F.col("node_n"), F.col("node_k")
        merged = (n == 0) | (F.abs(k - n * parent) <= z * F.sqrt(n * parent * (1 - parent)))
        leaves = leaves.join(counts, node).withColumn("bad", F.when(merged, parent).otherwise((k + smoothing * parent) / (n + smoothing))).drop("node_n", "node_k")
        if level % 4 == 3:
            leaves = materialize(leaves, f"url_shares_{level}")
    return leaves.select(nodes[-1], "bad")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labels: DataFrame | None = None, share: float = 0.02, support: int = 5, reject: float = 0.5) -> DataFrame:
    """Judge every url of ``pages`` (``page_id``, ``url``, and, unless there are labels,
    ``html`` if it has such a column; other columns are ignored).

    Returns ``page_id, host, path, rule, verdict, template, bad_share``: one row
    per input row, repeated rows included.  Labelled urls (``labels``: ``url``,
    ``bad`` 0 or 1, one row per url) teach the templates; without them every
    page's own evidence does.  Urls without a host share the empty host's tree."""
    url, host = F.col("url"), host_of(F.col("url"))
    if labels is None:
        html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
        urls = pages.select("page_id", host.alias("host"), path_of(url).alias("path"), page_evidence(host, html).alias("label"))
    else:
        labels = labels.select("url", F.col("bad").cast("int").alias("label"))
        urls = pages.select("page_id", "url", host.alias("host"), path_of(url).alias("path")).join(labels, "url", "left").drop("url")
    urls = urls.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    urls, depth = _template_levels(urls, share, support)
    urls = materialize(urls, "url_levels")
    leaf = f"node{depth}"
    purity = materialize(template_purity(urls, depth), "url_purity").withColumnRenamed(leaf, "leaf")
    learned = F.when(F.col("bad") > reject, BLOCK).otherwise(ALLOW)
    judged = urls.join(purity, urls[leaf] == purity["leaf"], "left")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), F.col(leaf).alias("template"), F.col("bad").alias("bad_share"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page url, by rule or by its learned path template."""
    return judge_urls(read_table(spark, base_dir, "pages"))
