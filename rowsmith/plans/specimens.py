"""Jobs over the flower measurements ``specimens``: class statistics, load checks, outliers, a
nearest-centroid classifier and k-means.

Class names are matched exactly. Means that are rounded are computed in decimal arithmetic so
that ties round half away from zero as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import strip_blank
from rowsmith.operators.aggregates import group_profile, mean_by_key
from rowsmith.sources.sinks import single_file_sink
from rowsmith.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# Classes whose means seed the three k-means centroids, in cluster order 1, 2, 3.
KMEANS_SEED_CLASSES = ["Florra-albis", "Florra-cerula", "Florra-rubra"]



def _classed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("class").isNotNull())


def class_mean(specimens: DataFrame) -> DataFrame:
    """Unrounded mean sepal width per class (classes with at least one value)."""
    means = mean_by_key(_classed(specimens), "class", "sepal_width", "sepal_width_mean")
    return means.filter(F.col("sepal_width_mean").isNotNull())


def write_class_mean(result: DataFrame, path: str) -> None:
    """The result as a single CSV file."""
    single_file_sink(result, path, "csv")


def class_profile(specimens: DataFrame) -> DataFrame:
    """Per class: the four means rounded half away from zero to two places, and the row count."""
    return group_profile(_classed(specimens), "class", MEASURES, 2, "counts")


def write_class_profile(result: DataFrame, path: str) -> None:
    """The result as a single CSV file with a header."""
    single_file_sink(result, path, "csv")


def class_stats(specimens: DataFrame) -> DataFrame:
    """Per class: rows, and min, max, mean and sample standard deviation of each measurement."""
    aggs = []
    for m in MEASURES:
        aggs += [
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
            F.avg(m).alias(f"{m}_mean"),
            F.stddev_samp(m).alias(f"{m}_stddev"),
        ]
    return _classed(specimens).groupBy("class").agg(F.count(F.lit(1)).alias("rows"), *aggs)


def class_outliers(specimens: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows with some measurement more than ``sigmas`` sample standard deviations from its class mean.

    The per-class statistics are one small row per class, joined back on ``class``.
    """
    rows = _classed(specimens)
    stats = rows.groupBy("class").agg(
        *[F.avg(m).alias(f"_mu_{m}") for m in MEASURES], *[F.stddev_samp(m).alias(f"_sd_{m}") for m in MEASURES]
    )
    joined = rows.join(stats, "class")
    out_flags = [
        F.when(
            F.col(m).isNotNull() & F.col(f"_sd_{m}").isNotNull() & (F.col(f"_sd_{m}") > 0)
            & (F.abs(F.col(m) - F.col(f"_mu_{m}")) > F.lit(sigmas) * F.col(f"_sd_{m}")),
            1,
        ).otherwise(0)
        for m in MEASURES
    ]
    counted = joined.withColumn("outlying", reduce(lambda x, y: x + y, out_flags).cast("int"))
    return counted.filter(F.col("outlying") > 0).select("class", *MEASURES, "outlying")


def specimen_load_check(specimens: DataFrame) -> DataFrame:
    """Rows failing a load rule, with the first: no_class, padded_class, missing_measure, non_positive."""
    c = F.col("class")
    present = reduce(lambda x, y: x & y, [F.col(m).isNotNull() for m in MEASURES])
    positive = reduce(lambda x, y: x & y, [F.col(m) > 0 for m in MEASURES])
    reason = (
        F.when(c.isNull(), "no_class")
        .when(c != strip_blank(c), "padded_class")
        .when(~present, "missing_measure")
        .when(~positive, "non_positive")
    )
    return specimens.select(*MEASURES, "class", reason.alias("reason")).filter(F.col("reason").isNotNull())


def write_specimen_quarantine(failing: DataFrame, path: str) -> None:
    """Failing rows to a quarantine folder."""
    failing.write.mode("overwrite").parquet(path)


def _complete(df: DataFrame) -> DataFrame:
    return df.filter(reduce(lambda x, y: x & y, [F.col(m).isNotNull() for m in MEASURES]))


def _sq_distance(point: list[Column], centre: list[Column]) -> Column:
    return reduce(lambda x, y: x + y, [(p - q) * (p - q) for p, q in zip(point, centre)])


def centroids(specimens: DataFrame) -> DataFrame:
    """The nearest-centroid model: per class, the mean of its complete training rows."""
    training = _complete(_classed(specimens))
    return training.groupBy("class").agg(*[F.avg(m).alias(m) for m in MEASURES])


def predict_nearest(rows: DataFrame, model_rows: list) -> DataFrame:
    """Add ``predicted``: the class of the nearest centroid (Euclidean), ties to the smaller name.

    The model is a short list of centroids inlined as a literal array; each row computes its
    distance to all of them inside the JVM.
    """
    cents = F.array(
        *[F.struct(F.lit(r["class"]).alias("c"), *[F.lit(float(r[m])).alias(m) for m in MEASURES]) for r in model_rows]
    )
    scored = F.transform(
        cents, lambda z: F.struct(_sq_distance([F.col(m) for m in MEASURES], [z[m] for m in MEASURES]).alias("d"), z["c"].alias("c"))
    )
    return rows.withColumn("predicted", F.array_min(scored)["c"])


def load_model(model: DataFrame) -> list:
    """Collect a centroid table: one short row per class."""
    return model.collect()


def class_nearest_centroid(specimens: DataFrame, model_path: str | None = None) -> DataFrame:
    """Confusion counts of a nearest-centroid classifier on its own training rows.

    When ``model_path`` is given, the centroids are saved there as Parquet.
    """
    model = centroids(specimens)
    if model_path:
        model.write.mode("overwrite").parquet(model_path)
    training = _complete(_classed(specimens))
    predicted = predict_nearest(training, load_model(model))
    return predicted.groupBy("class", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def specimen_kmeans(specimens: DataFrame, seed_classes: list[str] | None = None) -> DataFrame:
    """k-means (Lloyd's iterations) seeded from the means of ``seed_classes``.

    Each iteration assigns every complete row to its nearest centroid (ties to the lower number)
    and moves each centroid to the mean of its rows, computed in decimal arithmetic so that an
    unchanged assignment reproduces the same centroid exactly; it stops when no centroid moves,
    which is when no assignment changes. Only k centroid rows reach the driver per iteration; an
    empty cluster keeps its centroid.
    """
    seeds = seed_classes or KMEANS_SEED_CLASSES
    rows = _complete(specimens).select(*MEASURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeded = _complete(specimens).filter(F.col("class").isin(seeds)).groupBy("class").agg(
            *[F.avg(F.col(m).cast("decimal(28,10)")).alias(m) for m in MEASURES]
        ).collect()
        by_class = {r["class"]: [r[m] for m in MEASURES] for r in seeded}
        cents = [by_class.get(c) for c in seeds]
        if any(c is None for c in cents):
            raise ValueError("every seed class needs at least one complete row")
        sizes = {}
        while True:
            assigned = _assign(rows, cents)
            moved = assigned.groupBy("cluster").agg(
                F.count(F.lit(1)).alias("size"), *[F.avg(F.col(m).cast("decimal(28,10)")).alias(m) for m in MEASURES]
            ).collect()
            new = list(cents)
            sizes = {}
            for r in moved:
                new[r["cluster"] - 1] = [r[m] for m in MEASURES]
                sizes[r["cluster"]] = r["size"]
            if new == cents:
                break
            cents = new
        spark = rows.sparkSession
        out = [(i + 1, sizes.get(i + 1, 0), *[float(v) for v in cents[i]]) for i in range(len(cents))]
        return spark.createDataFrame(
            out, "cluster int, size bigint, sepal_length double, sepal_width double, petal_length double, petal_width double"
        )
    finally:
        rows.unpersist()


def _assign(rows: DataFrame, cents: list) -> DataFrame:
    point = [F.col(m) for m in MEASURES]
    dists = [_sq_distance(point, [F.lit(float(v)) for v in c]) for c in cents]
    pairs = F.array(*[F.struct(d.alias("d"), F.lit(i + 1).alias("k")) for i, d in enumerate(dists)])
    return rows.withColumn("cluster", F.array_min(pairs)["k"])


def _specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def class_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_mean(_specimens(spark, data_dir))


def class_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_profile(_specimens(spark, data_dir))


def class_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_stats(_specimens(spark, data_dir))


def class_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_outliers(_specimens(spark, data_dir))


def specimen_load_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return specimen_load_check(_specimens(spark, data_dir))


def class_nearest_centroid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_nearest_centroid(_specimens(spark, data_dir))


def specimen_kmeans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return specimen_kmeans(_specimens(spark, data_dir))
