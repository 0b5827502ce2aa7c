"""URL filter: host and path rules, and a character language-model ratio for URLs that no rule covers.

URLs that rules allow and block teach two variable-order Markov models of
their characters, query and fragment included. A URL's difference of log probabilities, divided by its
length, is compared with a threshold calibrated on rule-covered URLs that the
models have not seen. Everything runs as column expressions and joins.

Defined results: a URL that is null or has no ``://`` has an empty host and
path, and its characters are judged like any other's; with no allowed or no blocked URL to learn from, URLs without a rule are
allowed; repeated rows get the same verdict each.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    pattern = "^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, pattern, 1), UPPER, LOWER), F.regexp_extract(rest, pattern, 2)


def whole_text(url: Column) -> Column:
    """All of the URL, with A-Z lower-cased up to the end of the host, where case means nothing."""
    opening = F.regexp_extract(url, "^[^/?#]*://[^/?#]*", 0)
    return F.coalesce(F.concat(F.translate(opening, UPPER, LOWER), F.substr(url, F.length(opening) + 1)), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers the URL, as a struct of rule and verdict, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        covers = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(covers, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(texts: DataFrame, order: int) -> DataFrame:
    """One row per character of ``text`` and its end: the ``order`` characters before it and itself."""
    padded = F.concat(F.lit("\n" * order), "text", F.lit("\n"))
    grams = F.transform(F.sequence(F.lit(1), F.length("text") + 1), lambda i: F.substr(padded, i, F.lit(order + 1)))
    return texts.withColumn("gram", F.explode(grams)).drop("text")


def _log_ratios(grams: DataFrame, order: int) -> DataFrame:
    """(gram, ratio): log probability of each gram's last character, accepted model less rejected model.

    Each order's estimate backs onto the next shorter one, weighted by the
    number of different characters seen after the context (Witten-Bell).
    """
    sides = ("allow", "block")
    counts = grams.groupBy("gram").agg(*(F.count_if(F.col("side") == s).alias(s) for s in sides)).checkpoint()
    below = None
    for k in range(order + 1):
        level = counts.withColumn("key", F.substr("gram", F.lit(order + 1 - k))).groupBy("key").agg(*(F.sum(s).alias(s) for s in sides))
        context = Window.partitionBy(F.substr("key", F.lit(1), F.lit(k)))
        if below is None:
            level = level.withColumns({f"{s}_below": F.lit(1 / 256) for s in sides})
        else:
            level = level.withColumn("short", F.substr("key", F.lit(2))).join(below, "short")
        total = {s: F.sum(s).over(context) for s in sides}
        kinds = {s: F.greatest(F.lit(1), F.count_if(F.col(s) > 0).over(context)) for s in sides}
        level = level.withColumns({f"{s}_p": (F.col(s) + kinds[s] * F.col(f"{s}_below")) / (total[s] + kinds[s]) for s in sides})
        below = level.select(F.col("key").alias("short"), *(F.col(f"{s}_p").alias(f"{s}_below") for s in sides))
    return level.select(F.col("key").alias("gram"), (F.log("allow_p") - F.log("block_p")).alias("ratio"))


def judge_urls(pages: DataFrame, url_col: str, rules: Sequence[Rule], order: int = 4) -> DataFrame:
    """``pages`` with host, path, rule, verdict and ratio (per character; null where a rule decides).

    ``rules`` are evaluated in one expression and meant to number some
    hundreds. ``pages`` may not have columns of the added names.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    text = whole_text(F.col(url_col))
    texts = judged.select(text.alias("text"), F.col("found.verdict").alias("side")).distinct()
    # A fifth of the covered URLs calibrates the threshold and teaches nothing.
    texts = texts.withColumn("check", F.col("side").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(5)) == 0)).checkpoint()
    ratios = _log_ratios(_grams(texts.select("text", F.when(~F.col("check"), F.col("side")).alias("side")), order), order)
    open_texts = texts.where(F.col("side").isNull() | F.col("check"))
    scored = (
        _grams(open_texts.withColumn("url_text", F.col("text")), order).join(ratios, "gram")
        .groupBy("url_text", "side").agg(F.avg("ratio").alias("ratio")).checkpoint()
    )
    threshold = _threshold(scored.where("side is not null"))
    learned = texts.where(~F.col("check")).agg(*(F.count_if(F.col("side") == s) for s in ("allow", "block"))).first()
    verdict = F.when(F.col("ratio") >= threshold, "allow").otherwise("block") if all(learned) else F.lit("allow")
    open_scores = scored.where("side is null").select("url_text", "ratio")
    return (
        judged.withColumn("url_text", F.when(F.col("found").isNull(), text))
        .join(open_scores, "url_text", "left")
        .withColumns({"rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", verdict)})
        .drop("url_text", "found")
    )


def _threshold(checked: DataFrame) -> float:
    """Where both sides err equally often if their ratios were normal; zero if a side is missing."""
    sides = {r["side"]: r for r in checked.groupBy("side").agg(F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("spread")).collect()}
    if len(sides) < 2:
        return 0.0
    good, bad = sides["allow"], sides["block"]
    spread = good["spread"] + bad["spread"]
    if spread == 0:
        return (good["mean"] + bad["mean"]) / 2
    return (good["mean"] * bad["spread"] + bad["mean"] * good["spread"]) / spread
