"""Judging URLs: explicit rules first, then a tree of path templates learned from them.

Per host, path segments become a tree.  A segment that varies (numbers, long
codes, or one of many rare values) becomes a wildcard, and so does a branch
whose share of blocked URLs does not differ from its siblings' by more than
chance.  A template is rejected when enough of its URLs that a rule judged are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored, unused_name

Rule = tuple[str, str, str]  # verdict, host, path
BLOCK, ALLOW = "block", "allow"
WILDCARD = "*"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_VARIABLE = r"^[0-9]+([.][A-Za-z0-9]{1,5})?$|^(?=.*[0-9])[0-9a-fA-F-]{8,}$|^.{40,}$"


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ? or #, with A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (verdict, rule) that fits; it holds for its host and all subdomains."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, many: int = 20, rare: float = 3.0, deviations: float = 2.0) -> DataFrame:
    """Add a ``template`` to distinct host and path rows that count ``blocked`` and ``judged`` URLs.

    The tree grows by one segment at a time until every path has ended.  A segment is
    variable if it looks like a number or code, or if its parent has at least ``many``
    children with fewer than ``rare`` URLs each on average.  Other branches stay apart if their
    blocked share lies over ``deviations`` standard errors from their siblings'.  A path
    without siblings left has nothing to be compared with, so the rest of it is named at once.
    """
    columns = [*paths.columns, "template"]
    paths = paths.withColumns({"template": F.col("host"), "rest": F.split(F.regexp_replace("path", "^/", ""), "/")})
    parent, finished = F.regexp_replace("template", "/$", ""), []
    while True:
        # The last part of a path is a page, the others are folders and keep their slash.
        slash = F.when(F.size("rest") > 1, "/").otherwise("")
        paths = stored(paths.withColumn("segment", F.concat(F.get("rest", F.lit(0)), slash)), "paths")
        if paths.isEmpty():
            return reduce(DataFrame.union, finished, paths.select(*columns))
        branches = paths.groupBy("template", "segment").agg(F.count(F.lit(1)).alias("paths"), *[F.sum(c).alias(c) for c in ("urls", "blocked", "judged")])
        parents = branches.groupBy("template").agg(
            F.count(F.lit(1)).alias("children"), F.sum("paths").alias("all_paths"), F.sum("urls").alias("all_urls"), F.sum("blocked").alias("all_blocked"), F.sum("judged").alias("all_judged"))
        share, own_share = F.try_divide("all_blocked", "all_judged"), F.try_divide("blocked", "judged")
        error = F.sqrt(F.try_divide(share * (1 - share), F.col("judged")))
        # A branch without a judged URL, or without judged siblings, is like no other and keeps its name.
        alike = (F.col("all_judged") > F.col("judged")) & F.coalesce(F.abs(own_share - share) <= deviations * error, F.lit(False))
        varies = F.regexp_replace("segment", "/$", "").rlike(_VARIABLE) | ((F.col("children") >= many) & (F.col("all_urls") < rare * F.col("children")))
        slash = F.when(F.col("segment").endswith("/"), "/").otherwise("")
        name = F.when(varies | alike, F.concat(F.lit(WILDCARD), slash)).otherwise(F.col("segment"))
        names = branches.join(parents, "template").select("template", "segment", name.alias("name"), (F.col("all_paths") == 1).alias("alone"))
        whole = F.array_join(F.transform("rest", lambda s: F.when(s.rlike(_VARIABLE), WILDCARD).otherwise(s)), "/")
        longer = F.when(F.col("name") == "", F.col("template")).when(F.col("alone"), F.concat_ws("/", parent, whole)).otherwise(F.concat_ws("/", parent, "name"))
        paths = paths.join(names, ["template", "segment"]).withColumn("template", longer)
        paths = stored(paths.withColumn("ended", F.col("alone") | (F.size("rest") == 1)).drop("name", "segment", "alone"), "templates")
        finished.append(paths.where("ended").select(*columns))
        paths = paths.where("not ended").drop("ended").withColumn("rest", F.slice("rest", 2, F.size("rest")))


def judge_urls(pages: DataFrame, rules: list[Rule], purity: float = 0.8, prior: float = 0.25, weight: float = 4.0) -> DataFrame:
    """Add host, path, rule, verdict and template to pages with a ``url``.

    A fitting rule decides.  Otherwise the URL's template is blocked when
    (blocked + prior * weight) / (judged + weight) of its URLs under rules
    reaches ``purity``; a template without any such URL is allowed, as is a null URL.
    Columns of ``pages`` with these names are replaced.
    """
    names = ["host", "path", "rule", "verdict", "template"]
    kept = [c for c in pages.columns if c.lower() not in names]
    found = unused_name(pages, "found")
    pages = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    pages = pages.withColumn(found, rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.col(found).getField("verdict")
    paths = pages.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("urls"), F.count(F.when(verdict == BLOCK, 1)).alias("blocked"), F.count(verdict).alias("judged"))
    paths = stored(path_templates(paths), "templates")
    share = (F.sum("blocked") + prior * weight) / (F.sum("judged") + weight)
    templates = paths.groupBy("template").agg(F.when(share >= purity, BLOCK).otherwise(ALLOW).alias("by_template"))
    learned = paths.join(templates, "template").select("host", "path", "template", "by_template")
    return pages.join(learned, ["host", "path"]).select(
        *kept, "host", "path", F.col(found).getField("rule").alias("rule"), F.coalesce(verdict, "by_template").alias("verdict"), "template")
