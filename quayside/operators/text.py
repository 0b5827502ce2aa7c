"""Text corpus operators: words, term search and line clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import strip_control
from quayside.functions.split import split_drop_trailing


def tokenize(lines: DataFrame, value: str = "value", sep: str = " ", keep: list[str] | None = None) -> DataFrame:
    """One row per word with its 1-based position ``pos``.

    Lines split at every single ``sep``; trailing empty tokens are dropped and
    others kept, so ``' a  b '`` gives ``'', a, '', b``, the empty line one
    empty word and a line of separators none. Case, punctuation and Unicode
    composition are untouched.
    """
    keep = keep or []
    words = lines.select(
        *keep, F.posexplode_outer(split_drop_trailing(F.col(value), sep)).alias("_pos", "word")
    ).filter(F.col("_pos").isNotNull())
    return words.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word")


def word_counts(lines: DataFrame, value: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of each distinct word; counted map-side before the shuffle."""
    words = tokenize(lines, value, sep)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def containing(lines: DataFrame, term: str, value: str = "value") -> DataFrame:
    """Lines holding ``term`` as a literal, case-sensitive substring."""
    return lines.filter(F.col(value).contains(F.lit(term)))


def count_containing(lines: DataFrame, term: str, value: str = "value") -> DataFrame:
    """One row: the term and the number of lines that contain it."""
    return containing(lines, term, value).agg(
        F.lit(term).alias("term"), F.count(F.lit(1)).alias("lines")
    )


def clean_lines(lines: DataFrame, value: str = "value", at: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Trim control characters and spaces, measure, and cut into head and tail.

    ``trimmed`` drops every leading and trailing character up to U+0020;
    ``length`` counts code points; ``head`` is the first ``at`` code points
    and ``tail`` the rest.
    """
    keep = keep or []
    trimmed = strip_control(F.col(value))
    out = lines.select(*keep, trimmed.alias("trimmed"))
    return out.select(
        *keep,
        "trimmed",
        F.length("trimmed").cast("int").alias("length"),
        F.substring("trimmed", 1, at).alias("head"),
        F.expr(f"substring(trimmed, {at + 1})").alias("tail"),
    )
