"""Filtering pages by URL: fixed rules first, then a tree of path templates learned per host.

Paths of a host form a tree of segments.  A segment that varies (it holds
digits, or its parent has many children) becomes a wildcard.  Branches that
differ in one segment merge when their labelled pages are about as good.  A
template whose labelled pages are mostly bad, smoothed towards the share of
good pages overall, is rejected with all its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.sources.store import ensure_checkpoint_dir

#: Children from which on a segment is a wildcard, and the deepest level of the tree (what follows is one wildcard).
FANOUT, DEPTH = 20, 6
#: Standard errors apart at which two branches differ.
APART = 2.0
#: Weight of the overall share, in pages, and the least purity of an accepted template.
SMOOTHING, MIN_PURITY = 10.0, 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (host and path prefix, like ``example.com/en/``) that fits; null if none does."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def path_shape(path: Column) -> Column:
    """Segments of a path, those with digits as ``*``; all beyond DEPTH are one ``*``."""
    parts = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    return F.when(F.size(parts) > DEPTH, F.array_append(F.slice(parts, 1, DEPTH), F.lit("*"))).otherwise(parts)


def _wild(template: Column, level: int) -> Column:
    return F.transform(template, lambda s, i: F.when(i == level, F.lit("*")).otherwise(s))


def template_tree(paths: DataFrame) -> DataFrame:
    """Add ``template`` and its ``purity`` to distinct paths (host, shape, good, bad)."""
    held = paths.withColumn("template", F.col("shape"))
    for level in range(DEPTH):
        parent = Window.partitionBy("host", F.slice("template", 1, level))
        many = F.max("_rank").over(parent) > FANOUT
        ranked = held.withColumn("_rank", F.dense_rank().over(parent.orderBy(F.get("template", F.lit(level)))))
        held = ranked.withColumn("template", F.when(many, _wild(F.col("template"), level)).otherwise(F.col("template"))).drop("_rank")
    for level in reversed(range(DEPTH)):
        branch = Window.partitionBy("host", "template")
        siblings = Window.partitionBy("host", "_merged")
        held = held.withColumn("_merged", _wild(F.col("template"), level))
        for kind in ("good", "bad"):
            held = held.withColumn(f"_{kind}", F.sum(kind).over(branch)).withColumn(f"_all_{kind}", F.sum(kind).over(siblings))
        n, total = F.col("_good") + F.col("_bad"), F.col("_all_good") + F.col("_all_bad")
        share = F.try_divide("_all_good", total)
        error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), total - n)))
        gap = F.abs(F.try_divide("_good", n) - F.try_divide(F.col("_all_good") - F.col("_good"), total - n))
        alike = F.coalesce(gap <= APART * error, F.lit(True))
        held = held.withColumn("template", F.when(alike, F.col("_merged")).otherwise(F.col("template"))).select(*paths.columns, "template")
    whole = Window.partitionBy("host", "template")
    good, bad = F.sum("good").over(whole), F.sum("bad").over(whole)
    return held.withColumn("purity", (good + SMOOTHING * F.col("prior")) / (good + bad + SMOOTHING))


def judge(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", good: str = "good") -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for every row.

    ``good`` is 1 or 0 for labelled pages and null for others.  The longest
    rule that fits decides; where none does, the purity of the page's template
    does.  Null and malformed urls have an empty host and path, which are a
    template of their own.  Repeated rows stay; an empty table gives an empty
    result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(good).alias("good")).withColumn(
        "shape", path_shape(F.col("path"))
    )
    paths = parsed.groupBy("host", "shape").agg(F.count(F.when(F.col("good") > 0, 1)).alias("good"), F.count(F.when(F.col("good") <= 0, 1)).alias("bad")).checkpoint()
    total = paths.agg(F.sum("good"), F.sum("bad")).first()
    prior = (total[0] or 0) / max(1, (total[0] or 0) + (total[1] or 0)) if total[0] or total[1] else 1.0
    tree = template_tree(paths.withColumn("prior", F.lit(prior))).select("host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity").checkpoint()
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None).cast("string")
    by_template = F.when(F.col("purity") >= MIN_PURITY, "allow").otherwise("block")
    return (
        parsed.join(tree, ["host", "shape"])
        .withColumn("rule", rule)
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template", "purity")
    )
