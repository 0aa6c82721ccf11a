"""Quoted-CSV lines of the winery listing; all lines here are made up for the tests."""

import pytest

from rowsmith.plans import winery

REST = ",Chile,Maule,North,Carmenere,90,12.5"


@pytest.mark.parametrize(
    "written, name",
    [
        ('"Casa, Sol"', "Casa, Sol"), ('"Casa ""Sol"""', 'Casa "Sol"'), ('""', ""), ('"Casa" Sol', '"Casa" Sol'),
        ('"Casa', '"Casa'), ('"', '"'), ("", ""), ('"a"b"', '"a"b"'), ('Casa "Sol"', 'Casa "Sol"'), ('"' + "a," * 50_000 + '"', "a," * 50_000),
    ],
)
def test_quoted_names(spark, written, name):
    lines = spark.createDataFrame([(1, written + REST)], "line_id long, line string")
    (row,) = winery.winery_list_ingest(lines).collect()
    assert row["name"] == name and (row["points"], float(row["price"])) == (90, 12.5)


def test_every_line_is_loaded_or_set_aside(spark, tmp_path):
    texts = ["a" + REST, "a,b" + REST, "", None, "name,country,province,region,variety,points,price", "a" + REST + "\n"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    winery.write_winery_ingest(lines, f"{tmp_path}/records", f"{tmp_path}/aside")
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{tmp_path}/records").collect()) == [0, 5]
    aside = {r["line_id"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/aside").collect()}
    assert aside == {1: "field_count", 2: "field_count", 3: "field_count", 4: "header"}
