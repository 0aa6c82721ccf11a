"""Row-level operators: projections, filters, routing, semi/anti joins, unions, bag checks, co-group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_fields(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Keep the chosen fields; Catalyst prunes the rest down to the scan."""
    return df.select(*cols)


def key_value(df: DataFrame, key: Column | str, value: Column | str, names: tuple[str, str] = ("key", "value")) -> DataFrame:
    """Project to a key and a (computed) value, the shape every keyed aggregate starts from."""
    return df.select(_col(key).alias(names[0]), _col(value).alias(names[1]))


def equality_filter(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.filter(F.col(col) == F.lit(value))


def multi_field_filter(df: DataFrame, equalities: Mapping[str, object]) -> DataFrame:
    """Rows meeting every ``column == value`` pair (an AND of equalities)."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in equalities.items()])
    return df.filter(cond)


def threshold_filter(df: DataFrame, col: str, threshold, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``col >= threshold`` (inclusive, tested per row), optionally projected."""
    out = df.filter(F.col(col) >= F.lit(threshold))
    return out.select(*keep) if keep else out


def substring_filter(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` holds ``text`` literally, case-sensitive, anywhere in the value."""
    return df.filter(F.col(col).contains(F.lit(text)))


def prefix_pattern(pattern: str) -> str:
    """A regex that tests ``pattern`` at the start of the value only."""
    return f"^(?:{pattern})"


def regex_prefix_filter(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches ``pattern`` at its start (``Delhi`` keeps ``Delhiite``, not ``NewDelhi``)."""
    return df.filter(F.col(col).rlike(prefix_pattern(pattern)))


def tagged_split(df: DataFrame, tests: Mapping[str, Column], tag_col: str = "tag") -> DataFrame:
    """Route rows to named outputs by independent tests: one row per (row, tag) whose test holds.

    A row meeting no test is dropped; one meeting several appears once per tag. Each output is
    ``filter(tag == name)`` of the result, or a ``write.partitionBy(tag_col)``.
    """
    tags = F.array_compact(F.array(*[F.when(test, F.lit(tag)) for tag, test in tests.items()]))
    return df.select(F.explode(tags).alias(tag_col), "*")


def _join_condition(left: DataFrame, right: DataFrame, on: Sequence[str], right_on: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[lc] == right[rc] for lc, rc in zip(on, right_on)])


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str, right_on: Sequence[str] | str | None = None) -> DataFrame:
    """Left rows with a matching key on the right. Left repeats stay; right repeats do not multiply.

    Only the right side's keys are read. Spark broadcasts the right side when its measured size
    is under ``spark.sql.autoBroadcastJoinThreshold`` (also re-checked at run time by adaptive
    execution) and otherwise shuffles both sides into a sort-merge semi join.
    """
    on = [on] if isinstance(on, str) else list(on)
    right_on = on if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    keys = right.select(*right_on)
    return left.join(keys, _join_condition(left, keys, on, right_on), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str, right_on: Sequence[str] | str | None = None) -> DataFrame:
    """Left rows with no matching key on the right (NULL keys never match)."""
    on = [on] if isinstance(on, str) else list(on)
    right_on = on if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    keys = right.select(*right_on)
    return left.join(keys, _join_condition(left, keys, on, right_on), "left_anti")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def bag_diff(left: DataFrame, right: DataFrame, side_col: str = "side", labels: tuple[str, str] = ("only_a", "only_b")) -> DataFrame:
    """Rows of each input the other lacks, as bags: a row i times left and j times right gives
    ``max(i - j, 0)`` copies labelled ``labels[0]`` and ``max(j - i, 0)`` labelled ``labels[1]``.

    Compares whole rows with NULL equal to NULL, by one aggregation keyed on the row, so a
    row repeated many times costs one group, not many pairs.
    """
    cols = left.columns
    tagged = union_all(
        left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")),
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r")),
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_l").alias("_i"), F.sum("_r").alias("_j"))
    sides = F.array(
        F.struct(F.lit(labels[0]).alias("s"), F.greatest(F.col("_i") - F.col("_j"), F.lit(0)).alias("n")),
        F.struct(F.lit(labels[1]).alias("s"), F.greatest(F.col("_j") - F.col("_i"), F.lit(0)).alias("n")),
    )
    per_side = counts.select(*cols, F.explode(sides).alias("_x")).filter(F.col("_x.n") > 0)
    repeated = per_side.select(
        F.col("_x.s").alias(side_col), *cols, F.explode(F.array_repeat(F.lit(1), F.col("_x.n").cast("int"))).alias("_one")
    )
    return repeated.drop("_one")


def check_equal(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Distributed bag comparison labelled ``missing`` (expected, not produced) and ``unexpected``."""
    return bag_diff(expected, actual, "problem", ("missing", "unexpected"))


def assert_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Raise when the two frames differ as bags; only the differing rows reach the driver."""
    diff = check_equal(actual, expected)
    sample = diff.limit(20).collect()
    if sample:
        raise AssertionError(f"frames differ, e.g. {sample}")


def run_length_list(values: Column) -> Column:
    """Expand an array of ``struct(v, n)`` into ``v`` repeated ``n`` times, keeping order."""
    return F.flatten(F.transform(values, lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))


def cogroup(inputs: Mapping[str, DataFrame], key: str, values: Mapping[str, str], key_name: str | None = None) -> DataFrame:
    """One row per key found in any input, with the sorted list of that input's non-null values.

    ``inputs`` maps an output list name to a frame and ``values`` maps the same name to its value
    column. The inputs are unioned and grouped once. Equal (key, value) pairs are counted before
    the shuffle, so a hot key with repeated values moves counts, not copies; the lists are then
    rebuilt in code-point order with repeats kept. An input lacking the key gives an empty list,
    NULL keys form one group, and a row with a NULL value still makes its key appear.
    """
    out_key = key_name or key
    parts = [
        df.select(F.col(key).alias("_k"), F.lit(name).alias("_src"), F.col(values[name]).cast("string").alias("_v"))
        for name, df in inputs.items()
    ]
    counted = union_all(*parts).groupBy("_k", "_src", "_v").agg(F.count(F.lit(1)).alias("_n"))
    lists = [
        run_length_list(
            F.sort_array(
                F.collect_list(
                    F.when((F.col("_src") == name) & F.col("_v").isNotNull(), F.struct(F.col("_v").alias("v"), F.col("_n").alias("n")))
                )
            )
        ).alias(name)
        for name in inputs
    ]
    return counted.groupBy("_k").agg(*lists).withColumnRenamed("_k", out_key)
