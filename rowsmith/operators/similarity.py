"""Similarity join: pairs of texts that have most of their short substrings in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
#: Words of 64 bits in the sketch of a text's substrings.
SKETCH_WORDS = 4


def grams(text: str, size: int = GRAM) -> Column:
    """The distinct substrings of ``size`` characters; none if the text is shorter."""
    last = F.length(text) - (size - 1)
    cut = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col(text), i, F.lit(size)))
    return F.when(last > 0, F.array_distinct(cut)).otherwise(F.array().cast("array<string>"))


def similar_texts(left: DataFrame, right: DataFrame, threshold: float, size: int = GRAM) -> DataFrame:
    """``(left, right, similarity)`` for every pair of a text of ``left`` and one of ``right`` (one text
    column each) that are at least ``threshold`` similar: substrings in both divided by those in either.

    Not all pairs are compared. Two texts this similar share one of their rarest substrings, where
    "rarest" leaves out as many as they must have in common, less one, and a substring is the rarer the
    fewer pairs it would join; those of one side only join none. Texts are joined on these. A joined pair
    is measured once, if the numbers of substrings and a sketch of them allow the similarity at all.
    Nulls and texts too short for a substring are similar to nothing; repeated texts count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    sides = [side.select(F.col(side.columns[0]).alias("text")).where("text is not null").distinct() for side in (left, right)]
    texts = sides[0].withColumn("is_left", F.lit(True)).union(sides[1].withColumn("is_left", F.lit(False)))
    cut = texts.select("*", grams("text", size).alias("grams"))
    single = cut.select("text", "is_left", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    on_left = F.count_if("is_left").cast("double")
    found_in = single.groupBy("gram").agg((on_left * (F.count("*") - on_left)).alias("pairs"))
    # A sketch has one bit for each substring; substrings may share a bit.
    bit = F.pmod(F.xxhash64("gram"), F.lit(64 * SKETCH_WORDS))
    words = [F.bit_or(F.when(F.floor(bit / 64) == i, F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).otherwise(F.lit(0).cast("long"))) for i in range(SKETCH_WORDS)]
    sketch = [f"sketch{i}" for i in range(SKETCH_WORDS)]
    ranked = single.join(found_in, "gram").groupBy("is_left", "text", "n").agg(F.array_sort(F.collect_list(F.struct("pairs", "gram"))).alias("grams"), *(w.alias(c) for w, c in zip(words, sketch, strict=True)))
    # The small allowance keeps a product such as 0.6 * 5 from being rounded up.
    kept = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9).cast("int") + 1
    rare = ranked.select("is_left", "text", "n", *sketch, F.explode(F.slice("grams", F.lit(1), kept)).alias("g")).where("g.pairs > 0")
    one, other = (rare.where(F.col("is_left") == (side == "left")).select(F.col("text").alias(side), F.col("g.gram").alias("gram"), *(F.col(c).alias(f"{c}_{side}") for c in ("n", *sketch))) for side in ("left", "right"))

    def most_common(side: str, opposite: str) -> Column:
        """No more substrings than this are in both: each bit that only one sketch has is one that isn't."""
        return F.col(f"n_{side}") - sum(F.bit_count(F.col(f"{c}_{side}").bitwiseAND(F.bitwise_not(f"{c}_{opposite}"))) for c in sketch)

    near_size = F.least("n_left", "n_right") >= F.greatest("n_left", "n_right") * threshold - 1e-9
    most = F.least(most_common("left", "right"), most_common("right", "left"))
    near = near_size & (most * (1 + threshold) >= (F.col("n_left") + F.col("n_right")) * threshold - 1e-9)
    # As aggregates, the numbers keep the measuring after this step, where each pair comes once.
    pairs = one.join(other, "gram").where(near).groupBy("left", "right").agg(F.max("n_left").alias("n_left"), F.max("n_right").alias("n_right"))
    both = pairs.withColumn("both", F.size(F.array_intersect(grams("left", size), grams("right", size))))
    measured = both.select("left", "right", (F.col("both") / (F.col("n_left") + F.col("n_right") - F.col("both"))).alias("similarity"))
    return measured.where(F.col("similarity") >= threshold)
