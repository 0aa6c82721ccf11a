"""Link the product names of the comma-separated feed, which has no product ids, to the ids of the
tab-separated feed, although the two spell names differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import ascii_fold
from rowsmith.operators.relational import anti_join
from rowsmith.operators.similarity import similar_texts
from rowsmith.plans.revenue import revenue_lines
from rowsmith.plans.sales import LINE_ONLY, sales
from rowsmith.session import checkpoint_root
from rowsmith.sources.tables import read_table

#: Names count as the same product's from this share of common three-letter parts on.
SAME_NAME = 0.6


def _plain(names: DataFrame) -> DataFrame:
    """``names`` with ``plain``: the product name without accents and case."""
    return names.distinct().withColumn("plain", F.lower(ascii_fold("product")))


def product_name_links(purchases: DataFrame, revenue: DataFrame, threshold: float = SAME_NAME) -> DataFrame:
    """``(product, product_id, similarity)``: every name of the comma-separated feed with each product id
    that was sold under a similar name, and the greatest similarity of that id's names.

    Both feeds are reduced to their distinct names first, so the work grows with the catalogue. The names
    are kept in the checkpoint folder, so each feed is read once.
    """
    checkpoint_root(purchases.sparkSession)
    names = _plain(revenue_lines(revenue).select("product")).checkpoint()
    sold = _plain(sales(purchases, LINE_ONLY, ()).select("product_id", "product")).select("product_id", "plain").distinct().checkpoint()
    links = similar_texts(names.select("plain"), sold.select("plain"), threshold)
    found = names.join(links, names["plain"] == links["left"]).select("product", "right", "similarity")
    found = found.join(sold, found["right"] == sold["plain"])
    return found.groupBy("product", "product_id").agg(F.max("similarity").alias("similarity"))


def names_without_link(revenue: DataFrame, links: DataFrame) -> DataFrame:
    """Names of the comma-separated feed that :func:`product_name_links` found no product id for."""
    return anti_join(revenue_lines(revenue).select("product").distinct(), links, "product")


def product_name_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_name_links(read_table(spark, data_dir, "purchase_log"), read_table(spark, data_dir, "revenue_log"))
