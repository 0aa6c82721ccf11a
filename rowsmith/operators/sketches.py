"""Approximate and one-pass summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, by: Sequence[str] = (), rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """HyperLogLog++ distinct-count estimate per group; each task ships a fixed-size sketch."""
    est = F.approx_count_distinct(col, rsd).cast("double").alias(name)
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = 10_000, names: Sequence[str] | None = None
) -> DataFrame:
    """Approximate quantiles per group (rank error about ``1 / accuracy``); each is an input value."""
    q = F.percentile_approx(col, list(probs), accuracy)
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    grouped = df.groupBy(*by).agg(q.alias("_q"), F.count(F.lit(1)).alias("_n"))
    return grouped.select(*by, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, name: str = "count") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    The per-key counts are combined map-side and shuffled once. The grand total is a scalar
    subquery over those same counts, for which Spark reuses the counts' exchange, so the input
    is read once. Counts are exact, which is within any error an estimate would allow.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = counts.select(F.sum(name)).scalar()
    return counts.filter(F.col(name) >= F.lit(share) * total)
