"""Tables built from text files that the tests write, and jobs that start from them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import landing, revenue, sales, specimens, staff, winery
from rowsmith.sources import delimited_scan, header_skip_scan, read_table

from .conftest import rows_of_spark


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")
    return str(path.parent)


def test_field_count_never_depends_on_the_columns_used(spark, tmp_path):
    folder = _write(tmp_path / "a" / "x.csv", "h,h\n1,a\n\n2,b,extra\n3\n4, c \nh,h\n")
    loose = header_skip_scan(spark, folder, "n string, t string", strict=False)
    assert [r.n for r in loose.select("n").collect()] == ["1", "4", "h"] and loose.count() == 3
    for columns in (["n"], ["t"], ["n", "t"]):
        with pytest.raises(Exception, match="field_count"):
            header_skip_scan(spark, folder, "n string, t string").select(*columns).collect()
    with pytest.raises(Exception, match="unreadable"):
        delimited_scan(spark, _write(tmp_path / "b" / "x.tsv", "1\ta\nx\tb\n"), "n int, t string").select("t").collect()


def test_headers_go_once_per_file_however_files_are_split(spark, tmp_path):
    for i in range(5):
        folder = _write(tmp_path / "many" / f"{i}.csv", "n\n" + "".join(f"{i}-{j}\n" for j in range(300)) + "n\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        got = sorted(r.n for r in header_skip_scan(spark, folder, "n string").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted([f"{i}-{j}" for i in range(5) for j in range(300)] + ["n"] * 5)


def test_jobs_run_on_tables_built_from_files(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "purchase_log").dropDuplicates(["line_id"]).where(~F.col("line").rlike("[\r\n]"))
    log.select("feed", "line").repartition("feed").write.partitionBy("feed").text(str(tmp_path / "log"))
    built = landing.purchase_log_from_files(spark, str(tmp_path / "log"))
    assert [(n, t) for n, t in built.dtypes] == log.dtypes
    assert built.where("received_at is null").isEmpty()
    assert rows_of_spark(sales.sales_cleanup(built).drop("line_id")) == rows_of_spark(sales.sales_cleanup(log).drop("line_id"))
    for name, job in (("revenue_log", revenue.product_revenue), ("winery_list", winery.line_search)):
        lines = read_table(spark, sf001, name).where(~F.col("line").rlike("[\r\n]"))
        lines.select("line").write.text(str(tmp_path / name))
        again = job(landing.line_log_from_files(spark, str(tmp_path / name)))
        assert rows_of_spark(again.drop("line_id")) == rows_of_spark(job(lines).drop("line_id"))


def test_records_load_strictly_and_bad_lines_are_set_aside(spark, tmp_path):
    person = [str(i) for i in range(len(staff.STAFF_COLUMNS))]
    person[staff.STAFF_COLUMNS.index("gender")] = "M"
    text = "\n".join([",".join(staff.STAFF_COLUMNS), ",".join(person), "", ",".join([*person, "more"]), ",".join([' "x', *[""] * 36])])
    people = landing.staff_from_files(spark, _write(tmp_path / "staff" / "a.csv", text))
    landing.write_loaded(people, str(tmp_path / "people"), str(tmp_path / "aside"))
    loaded = spark.read.parquet(str(tmp_path / "people"))
    assert sorted(r.emp_id for r in loaded.collect()) == [' "x', "0"]
    assert sorted((r.fields, r.reason) for r in spark.read.parquet(str(tmp_path / "aside")).collect()) == [(1, "field_count"), (38, "field_count")]
    assert staff.employee_extracts(loaded, loaded.limit(0)).where("tag = 'male'").count() == 1
    flowers = "sepal_length,sepal_width,petal_length,petal_width,class\n5.0,3.5,1.5,0.25,Florra-albis\n6.0,,1.5,0.75,Florra-albis\n6.0,x,1,1,Florra-albis\n"
    found = landing.specimens_from_files(spark, _write(tmp_path / "flowers" / "a.csv", flowers))
    assert [r.reason for r in found.collect()] == [None, None, "unreadable"]
    (profile,) = specimens.class_profile(found.where("reason is null")).collect()
    assert profile["counts"] == 2 and float(profile["sepal_length"] if "sepal_length" in profile else profile[1]) == 5.5
