"""Jobs over the two employee record files (37 text columns each, kept verbatim).

Records are compared as whole rows with NULL equal to NULL. Where a job counts "each record
once", the two files are unioned and de-duplicated on all columns by one aggregation.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.parsing import all_digits, decimal_text
from rowsmith.operators.components import connected_components
from rowsmith.operators.relational import bag_diff, multi_field_filter, equality_filter, union_all
from rowsmith.sources.sinks import multi_sink, single_file_sink
from rowsmith.sources.tables import read_table

STAFF_COLUMNS = [
    "emp_id", "name_prefix", "first_name", "middle_initial", "last_name", "gender", "email", "father_name",
    "mother_name", "mother_maiden_name", "date_of_birth", "time_of_birth", "age_years", "weight_kg",
    "date_of_joining", "quarter_of_joining", "half_of_joining", "year_of_joining", "month_of_joining",
    "month_name_of_joining", "short_month", "day_of_joining", "dow_of_joining", "short_dow", "years_in_company",
    "salary", "last_hike_pct", "ssn", "phone", "place_name", "county", "city", "state", "zip", "region",
    "user_name", "password",
]

# Columns of the short contact extract.
SHORT_COLUMNS = ["emp_id", "name_prefix", "first_name", "middle_initial", "last_name", "email"]

EXTRACT_TAGS = ["all", "male", "male_jan", "short"]


def _staff(df: DataFrame) -> DataFrame:
    return df.select(*STAFF_COLUMNS)


def staff_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union of both files: a record in both appears twice."""
    return union_all(_staff(a), _staff(b))


def distinct_records(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct full rows across both files (NULL equal to NULL)."""
    return staff_union(a, b).distinct()


def extract(union: DataFrame, tag: str) -> DataFrame:
    """One of the four extracts of the union, with all 37 columns (others NULL in ``short``)."""
    if tag == "all":
        rows = union
    elif tag == "male":
        rows = equality_filter(union, "gender", "M")
    elif tag == "male_jan":
        rows = multi_field_filter(union, {"gender": "M", "short_month": "Jan"})
    elif tag == "short":
        rows = union.select(*[F.col(c) if c in SHORT_COLUMNS else F.lit(None).cast("string").alias(c) for c in STAFF_COLUMNS])
    else:
        raise ValueError(f"unknown extract {tag!r}")
    return rows.select(F.lit(tag).alias("tag"), *STAFF_COLUMNS)


def employee_extracts(a: DataFrame, b: DataFrame) -> DataFrame:
    """The four tagged extracts (all, male, male_jan, short) of the union of both files.

    One pass: each row is exploded into the tags whose test it meets, and the ``short`` copy
    keeps only the contact columns.
    """
    union = staff_union(a, b)
    male = F.col("gender") == F.lit("M")
    tags = F.array_compact(
        F.array(
            F.lit("all"),
            F.when(male, F.lit("male")),
            F.when(male & (F.col("short_month") == F.lit("Jan")), F.lit("male_jan")),
            F.lit("short"),
        )
    )
    tagged = union.select(F.explode(tags).alias("tag"), *STAFF_COLUMNS)
    is_short = F.col("tag") == F.lit("short")
    return tagged.select(
        "tag", *[F.col(c) if c in SHORT_COLUMNS else F.when(~is_short, F.col(c)).alias(c) for c in STAFF_COLUMNS]
    )


def write_employee_extracts(a: DataFrame, b: DataFrame, path: str, headers: dict[str, list[str]] | None = None) -> None:
    """Write each extract as one CSV file under ``<path>/<tag>`` with a caller-given header.

    The union is computed once and kept for all four writes. The ``short`` extract is written
    with its six columns only.
    """
    headers = headers or {}
    union = staff_union(a, b)

    def writer(tag: str):
        cols = SHORT_COLUMNS if tag == "short" else STAFF_COLUMNS

        def write(kept: DataFrame) -> None:
            out = extract(kept, tag).select(*cols)
            single_file_sink(out, f"{path}/{tag}", "csv", headers.get(tag, cols))

        return write

    multi_sink(union, {tag: writer(tag) for tag in EXTRACT_TAGS})


def joiners_by_month_gender(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct records per (short_month, gender) as written, NULL being a value."""
    return distinct_records(a, b).groupBy("short_month", "gender").agg(F.count(F.lit(1)).alias("joiners"))


def salary_by_region(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per region: records, records with an all-digit salary, and mean/min/max of those salaries."""
    recs = distinct_records(a, b)
    pay = F.when(all_digits("salary"), F.col("salary").try_cast("bigint"))
    return recs.groupBy("region").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count(pay).alias("paid"),
        F.avg(pay).alias("mean_salary"),
        F.min(pay).alias("min_salary"),
        F.max(pay).alias("max_salary"),
    )


def staff_tenure_by_region(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per region: records, records with a readable number of years, and the mean of those years."""
    years = F.when(decimal_text("years_in_company"), F.col("years_in_company").try_cast("double"))
    return distinct_records(a, b).groupBy("region").agg(
        F.count(F.lit(1)).alias("employees"), F.count(years).alias("with_years"), F.avg(years).alias("mean_years")
    )


def staff_anonymous_extract(a: DataFrame, b: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """Pay records under a pseudonym, without those of a gender, age band and region that fewer than
    ``k`` people share.

    The pseudonym is a keyed hash of ``emp_id``. It is made in Python, since the secret would otherwise
    stand in query plans and event logs.
    """

    def hide(batches):
        for ids in batches:
            yield ids.map(lambda i: None if i is None else hmac.new(secret, i.encode(), "sha256").hexdigest())

    hide.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    group = ["gender", "age_band", "region"]
    age = F.when(F.col("age_years").rlike(r"^[0-9]{1,3}(\.[0-9]+)?\z"), F.substring_index("age_years", ".", 1).try_cast("int"))
    people = distinct_records(a, b).withColumn("age_band", (F.floor(age / 10) * 10).cast("int"))
    shared = people.groupBy(*group).agg(F.count_distinct("emp_id").alias("people")).where(F.col("people") >= k)
    shared = shared.select(*[F.col(c).alias(f"of_{c}") for c in group])
    alike = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group]
    return people.join(shared, alike, "left_semi").select(F.pandas_udf(hide, "string")("emp_id").alias("person"), *group, "salary")


def withheld_records(a: DataFrame, b: DataFrame, extract: DataFrame) -> int:
    """How many records an anonymous extract of both files leaves out."""
    return distinct_records(a, b).count() - extract.count()


def staff_file_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows each file has that the other lacks, as bags, labelled ``only_a`` / ``only_b``."""
    return bag_diff(_staff(a), _staff(b), "side", ("only_a", "only_b"))


def check_staff_files_equal(a: DataFrame, b: DataFrame) -> None:
    """Fail when the two files differ as bags; only a few differing rows reach the driver."""
    sample = staff_file_diff(a, b).limit(10).collect()
    if sample:
        raise AssertionError(f"employee files differ, e.g. {[r.asDict() for r in sample[:3]]}")


# A joining date M/D/YY: one or two digits, one or two digits, two digits.
JOIN_DATE_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def staff_load_check(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every record of both files with the first field rule it breaks (NULL when it passes)."""
    both = union_all(_staff(a).withColumn("source", F.lit("a")), _staff(b).withColumn("source", F.lit("b")))
    d = F.col("date_of_joining")
    iso = F.format_string(
        "%04d-%02d-%02d",
        F.lit(2000) + F.regexp_extract(d, JOIN_DATE_SHAPE, 3).try_cast("int"),
        F.regexp_extract(d, JOIN_DATE_SHAPE, 1).try_cast("int"),
        F.regexp_extract(d, JOIN_DATE_SHAPE, 2).try_cast("int"),
    )
    real_date = d.rlike(JOIN_DATE_SHAPE) & iso.try_cast("date").isNotNull()
    reason = (
        F.when(~F.coalesce(all_digits("emp_id"), F.lit(False)), "bad_emp_id")
        .when(~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False)), "bad_gender")
        .when(~F.coalesce(real_date, F.lit(False)), "bad_joining_date")
        .when(~F.coalesce(all_digits("salary"), F.lit(False)), "bad_salary")
    )
    return both.select("source", "emp_id", reason.alias("reason"))


def write_staff_quarantine(checked: DataFrame, path: str) -> None:
    """Failing records, partitioned by reason."""
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("reason").parquet(path)


def staff_upsert(a: DataFrame, b: DataFrame) -> DataFrame:
    """One current record per emp_id: the second file's record wins over the first's.

    ``versions`` counts the distinct full rows carrying the id across both files. When the
    winning file holds several rows for an id, the greatest row (column order) is kept, so the
    merge is deterministic and re-running it gives the same table.
    """
    tagged = union_all(_staff(a).withColumn("_in_b", F.lit(0)), _staff(b).withColumn("_in_b", F.lit(1)))
    rows = tagged.groupBy(*STAFF_COLUMNS).agg(F.max("_in_b").alias("_in_b"))
    rest = [c for c in STAFF_COLUMNS if c != "emp_id"]
    per_id = rows.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(F.col("_in_b"), *[F.col(c) for c in rest])).alias("_win"),
    )
    return per_id.select(
        "emp_id",
        F.when(F.col("_win._in_b") == 1, F.lit("b")).otherwise(F.lit("a")).alias("source"),
        "versions",
        *[F.col(f"_win.{c}").alias(c) for c in rest],
    )


def write_staff_upsert(a: DataFrame, b: DataFrame, path: str) -> None:
    """Write the merged table with all 37 columns; the same inputs always give the same table."""
    staff_upsert(a, b).select(*STAFF_COLUMNS).write.mode("overwrite").parquet(path)


def staff_identity_groups(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per emp_id, the person it stands for: ids that share a social-security number, directly or
    through others, are one person, named by the smallest of them.

    ``ids`` and ``ssns`` count the person's different ids and numbers; several numbers point to an id
    that was given twice. Numbers compare as exact text, and an empty or missing one links nothing.
    """
    ssn = F.when(F.col("ssn") != "", F.col("ssn"))
    pairs = union_all(a.select("emp_id", ssn.alias("ssn")), b.select("emp_id", ssn.alias("ssn"))).distinct()
    # Every id is linked to the smallest one with its number, not to all others.
    least = pairs.where("ssn is not null").groupBy("ssn").agg(F.min("emp_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    roots = connected_components(pairs.join(least, "ssn").select("a", F.col("emp_id").alias("b")))
    people = pairs.join(roots, pairs["emp_id"] == roots["node"], "left").select("emp_id", "ssn", F.coalesce("root", "emp_id").alias("person"))
    counts = people.groupBy("person").agg(F.count_distinct("emp_id").alias("ids"), F.count_distinct("ssn").alias("ssns"))
    return people.select("emp_id", "person").distinct().join(counts, "person").select("emp_id", "person", "ids", "ssns")


def _files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "staff_file_a"), read_table(spark, data_dir, "staff_file_b")


def employee_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_extracts(*_files(spark, data_dir))


def joiners_by_month_gender_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return joiners_by_month_gender(*_files(spark, data_dir))


def salary_by_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_by_region(*_files(spark, data_dir))


def staff_tenure_by_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_tenure_by_region(*_files(spark, data_dir))


def staff_anonymous_extract_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """An extract under a secret of its own, which nobody keeps."""
    return staff_anonymous_extract(*_files(spark, data_dir), secrets.token_bytes(32))


def staff_file_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_file_diff(*_files(spark, data_dir))


def staff_load_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_load_check(*_files(spark, data_dir))


def staff_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_upsert(*_files(spark, data_dir))


def staff_identity_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_identity_groups(*_files(spark, data_dir))
