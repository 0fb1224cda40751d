"""Verdicts on URLs, by rules and, where no rule fits, by the template of the path.

The paths of a host form a tree, one level for each segment.  It is generalised
from the top down.  Below each branch, segments that many pages share stay, and
all others (ids, dates, titles) become the wildcard ``*``.  Then branches that look
alike statistically, such as ``/en/`` and ``/fr/``, are merged to ``/(en|fr)/``.
A template is rejected if nearly all its labelled pages are blocked ones.

Each level is a few aggregations over all hosts.  Of a host, however large, only
the segments that stay (50 for a branch at most) are ever held together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpulse.session import saved

#: A segment stays if it has so many pages, and this share of its branch.
LEAST_PAGES = 8
LEAST_SHARE = 0.02
#: What follows the last but one segment of this number counts as one segment.
DEPTH = 12
#: Chance of keeping two branches apart that have the same distribution.
ALPHA = 0.05
REJECT_AT = 0.9


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with its subdomains and the paths that start with ``path``."""
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` of a URL: the host in lower case, and the path without query and fragment."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name (host and path) and verdict; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda x: (len(x.host + x.path), x)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame) -> DataFrame:
    """Rows (host, path, template, purity) for distinct ``paths`` (host, path, pages, labelled, blocked).

    ``pages`` counts the pages of a path, ``labelled`` those with a label and ``blocked`` those labelled as
    blocked.  ``purity`` is the share of blocked ones among the labelled pages of
    the template, with one more page of either kind added.
    """
    node = ["_host", "_template"]
    segments = F.filter(F.split("path", "/", DEPTH + 1), lambda x: x != "")
    rows = saved(paths.select(F.col("host").alias("_host"), F.col("path").alias("_path"), segments.alias("_segments"), F.lit("").alias("_template"),
                              F.struct("pages", "labelled", "blocked").alias("_sums")))
    deepest = rows.agg(F.max(F.size("_segments"))).first()[0] or 0
    for depth in range(deepest):
        here, following = F.get("_segments", F.lit(depth)), F.get("_segments", F.lit(depth + 1))

        def total(which: Column | bool, name: str = "pages") -> Column:
            return F.sum(F.when(which, F.col(f"_sums.{name}")).otherwise(0))

        counts = (rows.where(here.isNotNull()).groupBy(*node, here.alias("segment")).agg(
            total(F.lit(True)).alias("pages"), total(following.isNull()).alias("last"), total(following.rlike("^[0-9]")).alias("numbered"),
            total(F.lit(True), "labelled").alias("labelled"), total(F.lit(True), "blocked").alias("blocked")))
        sizes = counts.groupBy(*node).agg(F.sum("pages").alias("_all"))
        lasting = (counts.where(F.col("pages") >= LEAST_PAGES).join(sizes, node).where(F.col("pages") >= F.col("_all") * LEAST_SHARE)
                   .groupBy(*node).agg(F.collect_list(F.struct("segment", "pages", "last", "numbered", "labelled", "blocked")).alias("branches")))
        names = lasting.mapInPandas(_merge_branches, "_host string, _template string, _segment string, _name string")
        named = rows.withColumn("_segment", here).join(names, [*node, "_segment"], "left")
        step = F.when(F.col("_segment").isNotNull(), F.concat(F.lit("/"), F.coalesce("_name", F.lit("*")))).otherwise("")
        rows = saved(named.select("_host", "_path", "_segments", F.concat("_template", step).alias("_template"), "_sums"))
    # Saved on its own, so that the join can split the rows of a large template.
    purity = saved(rows.groupBy(*node).agg(((F.sum("_sums.blocked") + 1) / (F.sum("_sums.labelled") + 2)).alias("purity")))
    return rows.join(purity, node).select(F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_template").alias("template"), "purity")


def alike(one: dict, other: dict) -> bool:
    """Whether two branches may have the same distribution of what follows and of labels, by Hoeffding's bound."""
    def close(part: str, whole: str) -> bool:
        n, m = one[whole], other[whole]
        if not n or not m:
            return n == m
        return abs(one[part] / n - other[part] / m) <= math.sqrt(math.log(2 / ALPHA) / 2) * (n ** -0.5 + m ** -0.5)
    return close("last", "pages") and close("numbered", "pages") and close("labelled", "pages") and close("blocked", "labelled")


def _merge_branches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The name of every lasting segment: its own, or that of its group.

    A group starts with its largest branch, and takes those that are like it.
    """
    for frame in frames:
        rows = []
        for host, template, branches in frame.itertuples(index=False):
            groups: list[list[dict]] = []
            for branch in sorted(branches, key=lambda x: (-x["pages"], x["segment"])):
                group = next((group for group in groups if alike(group[0], branch)), None)
                if group:
                    group.append(branch)
                else:
                    groups.append([branch])
            for group in groups:
                segments = sorted(branch["segment"] for branch in group)
                name = f"({'|'.join(segments)})" if len(segments) > 1 else segments[0]
                rows += [(host, template, segment, name) for segment in segments]
        yield pd.DataFrame(rows, columns=["_host", "_template", "_segment", "_name"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], carry: Sequence[str] = ("page_id",)) -> DataFrame:
    """Columns ``carry``, host, path, rule, verdict, template and purity for all ``pages`` (url).

    ``rules`` is a short list.  The longest rule that fits decides.  Pages without one are
    judged by their template, which learns from all pages of the host: those that a rule
    blocks are its blocked ones, and all others are good ones.  Templates with a ``purity`` of 0.9 or more are blocked.
    Null URLs and those without ``://`` have an empty host and path; repeated rows count each time.
    """
    host, path = host_and_path(F.col("_url"))
    found = (pages.select(F.struct(*carry).alias("_row"), F.col("url").alias("_url")).select("_row", host.alias("host"), path.alias("path"))
             .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    blocked = F.count_if(F.coalesce(F.col("_rule.verdict") == "block", F.lit(False)))
    templates = path_templates(found.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("*").alias("labelled"), blocked.alias("blocked")))
    by_template = F.when(F.col("purity") >= REJECT_AT, "block").otherwise("allow")
    return found.join(templates, ["host", "path"]).select(
        *[F.col("_row")[name].alias(name) for name in carry], "host", "path", F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", by_template).alias("verdict"), "template", "purity")
