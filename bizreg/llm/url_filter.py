"""URL filtering by host and path rules, extended to unlisted URLs by a tree of path templates.

URLs that a rule decides serve as labels. Per host the paths form a tree:
segments with digits become wildcards, and so do unlabelled segments with many
siblings, such as article titles. Sibling branches whose labels do not differ
significantly from their siblings' merge into one branch. A template is
rejected when its smoothed share of blocked labels is high; a template with few
or no labels stays allowed. Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.work_tables import stored

#: Host suffix and path prefix, and what becomes of URLs under them.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
LEAST_LEVELS = 3  # path segments told apart, or one more than the deepest rule has; deeper ones share their parent's template
REJECTED_PURITY = 0.8
DIFFERENT_AT = 1.96  # standard errors
MANY_SIBLINGS = 100  # a place in the path with more different segments than this holds names, not sections
WILDCARD, NAMES, MERGED = "*", "**", "+"


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path`` of a URL; both empty if it is null or has no ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)}


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that covers ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, rest = rule.partition("/")
        covers = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        found = F.when(covers & F.startswith("path", F.lit(slash + rest)), rule).otherwise(found)
    return found


def path_levels(rules: dict[str, str]) -> list[str]:
    """A column name for each path segment that the tree tells apart."""
    deepest = max((sum(s != "" for s in rule.split("/")[1:]) for rule in rules), default=0)
    return [f"s{i}" for i in range(1, max(LEAST_LEVELS, deepest + 1) + 1)]


def _segments(levels: list[str]) -> dict[str, Column]:
    """The path's leading segments, with those that hold a digit as wildcards; empty where the path is shorter."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    return {name: F.when(F.coalesce(F.get(parts, F.lit(i)), F.lit("")).rlike("[0-9]"), WILDCARD)
            .otherwise(F.coalesce(F.get(parts, F.lit(i)), F.lit(""))) for i, name in enumerate(levels)}


def _merge_similar(tree: DataFrame, levels: list[str], level: int) -> DataFrame:
    """Give branches of one level a common name: where their labels agree with all their siblings' taken together,
    and where they have no labels but many siblings."""
    parent, name = ["host", *[f"t_{s}" for s in levels[:level]]], levels[level]
    branches = tree.groupBy(*parent, name).agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
    whole = branches.groupBy(*parent).agg((F.sum("b") / F.nullif(F.sum("n"), F.lit(0))).alias("rate"),
                                          F.count_if(F.col("n") > 0).alias("siblings"), F.count("*").alias("children"))
    error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("n"))
    alike = (F.col("n") > 0) & (F.col("siblings") > 1) & (F.abs(F.col("b") / F.nullif("n", F.lit(0)) - F.col("rate"))
                                                       <= DIFFERENT_AT * error)
    varied = (F.col("n") == 0) & (F.col("children") > MANY_SIBLINGS) & ~F.col(name).isin("", WILDCARD)
    named = branches.join(whole, parent).select(
        *parent, name, F.when(F.coalesce(alike, F.lit(False)), MERGED).when(varied, NAMES).otherwise(F.col(name)).alias(f"t_{name}"))
    return tree.join(named, [*parent, name])


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every row of ``pages (page_id, url)``.

    Columns: ``page_id, host, path, rule`` (null if none fits), ``template``,
    ``purity`` (the template's smoothed share of blocked labels) and
    ``verdict``: the rule's, else ``block`` for a rejected template, else
    ``allow``. Equal URLs get equal verdicts; rows are never dropped.
    """
    levels = path_levels(rules)
    judged = F.lit(None).cast("string")
    for rule, outcome in rules.items():
        judged = F.when(F.col("rule") == rule, outcome).otherwise(judged)
    urls = (pages.select("page_id", *[c.alias(n) for n, c in url_parts(F.col("url")).items()])
            .withColumn("rule", matching_rule(rules)).withColumn("ruled", judged).withColumns(_segments(levels)))
    tree = stored(urls.groupBy("host", *levels).agg(F.count_if(F.col("ruled") == "block").alias("blocked"),
                                                    F.count("ruled").alias("labelled")), "path-tree")
    for level in range(len(levels)):
        tree = stored(_merge_similar(tree, levels, level), "path-tree")
    names = [f"t_{s}" for s in levels]
    purity = (F.sum("blocked") + 1) / (F.sum("labelled") + 2)
    templates = tree.groupBy("host", *names).agg(purity.alias("purity"))
    leaves = stored(tree.join(templates, ["host", *names])
                    .select("host", *levels, F.concat_ws("/", "host", *names).alias("template"), "purity"), "templates")
    verdict = F.coalesce("ruled", F.when(F.col("purity") >= REJECTED_PURITY, "block").otherwise("allow"))
    return (urls.join(leaves, ["host", *levels])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL verdict under :data:`RULES`."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
