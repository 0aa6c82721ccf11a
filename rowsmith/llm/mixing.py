"""Mix sources to target weights by temperature, within a limit on how often a text repeats.

Each source's weight is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (as they come). The smallest exponent that keeps every source within its repetition limit is
found by bisection. Weights become rows by whole passes over a source and one part of a pass: the
documents of a source are dealt into blocks, the blocks are put in a random order, anew for each pass,
and they are taken until the source's budget is met."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

#: Tokens of a block, about; only the block where a budget ends is ordered document by document.
BLOCK_TOKENS = 1_000_000
MAX_REPEATS = 2.0
SEED = 17
#: With more sources than this, their plan is joined by shuffling instead of being sent to all tasks.
SENT_SOURCES = 10_000


def tempered(tokens: dict, exponent: float) -> dict:
    """Weights that sum to 1: the shares of ``tokens``, exponentiated and normalised. Sources
    without tokens get none."""
    total = sum(tokens.values())
    raised = {k: (n / total) ** exponent if n else 0.0 for k, n in tokens.items()}
    return {k: x / sum(raised.values()) for k, x in raised.items()} if total else raised


def entropy(weights: dict) -> float:
    """Shannon entropy in nats."""
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def mixing_weights(tokens: dict, budget: float | None = None, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None) -> tuple[float, dict]:
    """The exponent and weights for the token counts of all sources.

    Either the entropy of the weights is to be ``target_entropy`` (or as near as an exponent from 0
    to 1 brings it), or no source may be read more than ``max_repeats`` times for ``budget`` tokens.
    Without a budget it is just large enough to read every source once."""

    def too_flat(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) > target_entropy
        size = budget or one_pass(tokens, weights)
        return any(weights[k] * size > max_repeats * n * (1 + 1e-9) for k, n in tokens.items() if n)

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low, tempered(tokens, low)
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high, tempered(tokens, high)


def one_pass(tokens: dict, weights: dict) -> float:
    """The least budget at which every source is read once or more."""
    return max((n / weights[k] for k, n in tokens.items() if n), default=0.0)


def mix_sources(documents: DataFrame, budget: float | None = None, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None, seed: int = SEED) -> DataFrame:
    """The mixture as rows of ``documents`` (doc_id, text, source), one for each time a document is
    read, with the number of its ``pass`` over the source and the place of its ``block`` in the mixture.
    A source's blocks hold the same documents in every pass. Read by ``block``, the blocks of all sources
    and passes are in random order, so the weights hold throughout and not only at the end.

    Tokens are counted as runs of characters other than white space. Null is a source like any
    other. A source comes within one document of its budget; texts without tokens go with their
    neighbours in the order. Every row counts for itself, also if it repeats another or has no doc_id.
    If ``documents`` has a column named ``pass`` or ``block``, it stays and the new one is left out. Only
    the sources' totals and where their last pass ends reach the driver, a few numbers for each source.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    # Rows are ordered by a hash of all columns and their place, so that equal ones are told apart.
    given = documents.columns
    documents = documents.withColumn("__row", F.xxhash64(F.monotonically_increasing_id(), *given))
    sized = documents.select("source", "__row", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n")).checkpoint()
    tokens = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    _, weights = mixing_weights(tokens, budget, max_repeats, target_entropy)
    size = budget or one_pass(tokens, weights)
    plan = []
    for source, n in tokens.items():
        passes = weights[source] * size / n if n else 1.0
        whole = math.floor(passes + 1e-9)
        plan.append((source, whole, max(0.0, passes - whole) * n, max(1, math.ceil(n / BLOCK_TOKENS))))
    plan = spark.createDataFrame(plan, documents.select("source").schema.add("whole", "integer").add("rest", "double").add("blocks", "integer"))

    def order(number: str) -> Column:
        return F.xxhash64("__row", F.col(number) + seed)

    def drawn(number: str, blocks: str) -> Column:
        """When a document's block is drawn in a pass: blocks are taken from the smallest number on."""
        return F.xxhash64("source", F.pmod(F.xxhash64("__row", F.lit(seed)), F.col(blocks)), F.col(number) + seed)

    def with_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
        plan = plan.withColumnRenamed("source", "planned")
        plan = F.broadcast(plan) if len(tokens) <= SENT_SOURCES else plan
        return df.join(plan, df["source"].eqNullSafe(plan["planned"])).drop("planned")

    # The block of the last pass in which a source's budget runs out, then the document.
    last = with_plan(sized, plan).where("rest > 0").withColumn("order", order("whole")).withColumn("block", drawn("whole", "blocks"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("block")) - F.col("n")
    ends = last.groupBy("source", "block", "rest").agg(F.sum("n").alias("n")).withColumn("before", before).where("before < rest and before + n >= rest")
    ends = ends.select("source", F.col("block").alias("last"), "before")
    part = with_plan(last, ends).where("block = last")
    reached = F.sum("n").over(Window.partitionBy("source").orderBy("order")) + F.col("before")
    cuts = part.withColumn("reached", reached).where("reached >= rest").groupBy("source", "last").agg(F.min("order").alias("cut"))
    cuts = spark.createDataFrame(cuts.collect(), cuts.schema)
    joined = plan["source"].eqNullSafe(cuts["source"])
    plan = plan.join(cuts, joined, "left").select(plan["source"], *(F.col(c).alias(f"__{c}") for c in ("whole", "blocks", "last", "cut")))

    here = order("__whole")
    place = drawn("__whole", "__blocks")
    more = F.coalesce((place < F.col("__last")) | ((place == F.col("__last")) & (here <= F.col("__cut"))), F.lit(False))
    passes = F.sequence(F.lit(0), F.col("__whole") + more.cast("int"))
    mixed = with_plan(documents, plan).withColumn("__pass", F.explode(F.slice(passes, 1, F.size(passes) - 1)))
    # Hashed again, as the blocks that a part of a pass takes are those with the smallest numbers.
    new = {"pass": F.col("__pass"), "block": F.xxhash64(drawn("__pass", "__blocks"))}
    return mixed.select(*given, *(column.alias(name) for name, column in new.items() if name not in given))


def mix_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mixture of all documents holds each of them, and the first block that does."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents).groupBy("doc_id", "source").agg(F.count("*").alias("copies"), F.min("block").alias("first_block"))
