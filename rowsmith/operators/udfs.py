"""Applying callers' Python functions, vectorised through Arrow, and packaging reusable steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def map_udf(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a one-value-in, one-value-out Python function as a column function.

    Values travel in Arrow batches and arrive as Python values: NULL as None, integers unrounded.

    Prefer a built-in column expression; use this only for logic Spark cannot express.
    """

    return F.udf(fn, return_type, useArrow=True)


def flat_map_udtf(df: DataFrame, fn: Callable[..., Iterator[tuple]], schema: StructType | str, cols: list[str] | None = None, **kwargs) -> DataFrame:
    """Apply ``fn(row_values..., **kwargs)`` yielding zero or more output rows per input row.

    Values travel as those of :func:`map_udf` do; the output schema is declared.
    """
    row = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = map_udf(lambda *values: list(fn(*values, **kwargs)), ArrayType(row))
    return df.select(F.inline(rows(*(cols or df.columns))))


def composite_transform(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Package several steps as one reusable ``DataFrame -> DataFrame`` step for ``df.transform``."""

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run

