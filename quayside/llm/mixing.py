"""Mix sources to target weights by temperature, and realise the weights as permuted blocks of documents.

Source i with token share p_i gets the weight p_i^a / sum(p^a). The exponent a
runs from 1 (natural shares) to 0 (all sources alike) and is bisected to the
value that meets a target entropy or a repetition limit. A source's documents
are then dealt in blocks, each a fresh permutation of the whole source, until
its share of the token budget is used; only the last block is cut.

Defined results: rows with a null source form one source; texts that are null
or empty count as one token, so no document is weightless; repeated rows are
dealt together; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 6  # bisection steps that one pass over the shares evaluates
PASSES = 5
BINS = 4096


def bisect_exponent(
    shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None, budget_tokens: float | None = None
) -> float:
    """The exponent that meets the target; ``shares`` has one row per source with its ``tokens``.

    ``target_entropy`` (nats): the largest exponent whose weights reach it.
    ``max_repeats``: the smallest exponent at which no source is used more
    often than that under ``budget_tokens`` (without a budget: relative to the
    least repeated source). Where no exponent meets the target, the nearest end
    of [0, 1] is returned.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    total, least, most = shares.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def flat_enough(exponents: list[float]) -> dict[float, bool]:
        """Whether each exponent's weights are at least as even as the target allows (entropy), or too even (repeats)."""
        power = F.pow(share, F.col("a"))
        sums = (
            shares.select("tokens", F.explode(F.array(*map(F.lit, exponents))).alias("a"))
            .groupBy("a").agg(F.sum(power).alias("z"), F.sum(power * F.log(share)).alias("s"))
        )
        if target_entropy is not None:
            even = F.log("z") - F.col("a") * F.col("s") / F.col("z") >= target_entropy
        else:
            top = F.pow(F.lit(least / total), F.col("a") - 1)
            scale = F.pow(F.lit(most / total), F.col("a") - 1) if budget_tokens is None else F.col("z") * (total / budget_tokens)
            even = top / scale > max_repeats
        return {row["a"]: row["even"] for row in sums.select("a", even.alias("even")).collect()}

    ends = flat_enough([0.0, 1.0])
    if not ends[0.0] or ends[1.0]:
        return 1.0 if ends[1.0] else 0.0
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        # All midpoints that the next steps can reach are evaluated at once.
        width = (high - low) / (1 << STEPS)
        even = flat_enough([low + width * i for i in range(1, 1 << STEPS)])
        for _ in range(STEPS):
            middle = (low + high) / 2
            if even[min(even, key=lambda a: abs(a - middle))]:
                low = middle
            else:
                high = middle
    return low if target_entropy is not None else high


def mix_sources(
    docs: DataFrame,
    source_col: str,
    id_col: str,
    tokens: Column,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    budget_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with each row once per block that deals it, plus mix_block (from 0) and mix_position (0 to 1).

    Sorted by mix_position, every stretch of the mix holds the sources in their
    target weights. Without ``budget_tokens`` the budget is the least one that
    deals every document at least once. Columns of ``docs`` with the two added
    names are replaced.
    """
    names = [c for c in docs.columns if c not in ("mix_block", "mix_position")]
    key = F.to_json(F.struct(F.col(source_col).alias("s")))  # tells null from an empty name

    def spot(row_id: Column, block: Column) -> Column:
        """A row's place in the permutation of its source for one block, from 0 to 1."""
        return F.pmod(F.xxhash64(F.lit(seed), row_id, block), F.lit(1 << 40)) / float(1 << 40)

    narrow = docs.select(
        key.alias("key"), F.col(id_col).cast("string").alias("row_id"), F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens")
    ).checkpoint()
    shares = narrow.groupBy("key").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = bisect_exponent(shares, target_entropy, max_repeats, budget_tokens)
    total, most = shares.agg(F.sum("tokens"), F.max("tokens")).first()
    total, most = total or 1, most or 1
    scale = shares.agg(F.sum(F.pow(F.col("tokens") / total, F.lit(exponent)))).first()[0] or 1.0
    budget = budget_tokens or scale * total * (most / total) ** (1 - exponent)
    repeats = F.pow(F.col("tokens") / total, F.lit(exponent - 1)) * (budget / (scale * total))
    # A source that is dealt a whole number of times up to rounding has no cut block.
    plan = shares.withColumn("repeats", repeats).withColumn("whole", F.floor(F.col("repeats") + 1e-9))
    plan = plan.withColumn("part_tokens", F.greatest(F.lit(0.0), (F.col("repeats") - F.col("whole")) * F.col("tokens"))).drop("tokens")

    # Where the last block of a source is cut: running token sums over bins of the permutation, then within one bin.
    placed = narrow.join(plan, "key").withColumn("spot", spot(F.col("row_id"), F.col("whole"))).withColumn("bin", F.floor(F.col("spot") * BINS))
    bins = placed.groupBy("key", "bin").agg(F.sum("tokens").alias("in_bin"), F.first("part_tokens").alias("part_tokens"))
    before = F.sum("in_bin").over(Window.partitionBy("key").orderBy("bin")) - F.col("in_bin")
    cut_bins = bins.withColumn("before", before).where(
        (F.col("before") < F.col("part_tokens")) & (F.col("before") + F.col("in_bin") >= F.col("part_tokens"))
    )
    inside = placed.join(cut_bins.select("key", "bin", "before"), ["key", "bin"])
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("key", "bin").orderBy("spot"))
    cuts = (
        inside.withColumn("reached", reached).where(F.col("reached") - F.col("tokens") < F.col("part_tokens"))
        .groupBy("key").agg(F.max("spot").alias("cut"))
    )
    plan = plan.join(cuts, "key", "left").select("key", "repeats", "whole", F.coalesce("cut", F.lit(-1.0)).alias("cut"))

    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    dealt = docs.select(key.alias("key"), F.col(id_col).cast("string").alias("row_id"), row).join(plan.checkpoint(), "key")
    last = F.when(spot(F.col("row_id"), F.col("whole")) <= F.col("cut"), 1).otherwise(0)
    blocks = F.when(F.col("whole") + last > 0, F.sequence(F.lit(0).cast("long"), F.col("whole") + last - 1))
    dealt = dealt.withColumn("mix_block", F.explode(blocks))
    # The cut block is spread over the part of the mix that its source has left.
    share = F.when(F.col("mix_block") == F.col("whole"), (F.col("repeats") - F.col("whole")) / F.greatest("cut", F.lit(1e-12))).otherwise(1.0)
    place = F.col("mix_block") + spot(F.col("row_id"), F.col("mix_block")) * share
    return dealt.select("row.*", "mix_block", (place / F.greatest("repeats", "whole")).alias("mix_position"))
