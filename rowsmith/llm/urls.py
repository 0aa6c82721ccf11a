"""Judge page URLs by host and path rules and by a list of known bad URLs.

The list may be long, so a URL first asks a blocked Bloom filter of it. Only possible hits are
shuffled to an exact join, which removes the filter's false positives."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bloom import bloom_filter, might_contain

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty
    for a null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page: host without ``www.`` or a default port, path without
    closing slashes, query without tracking fields, no scheme and no fragment. Null if there is no host."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)?\z", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    fields = F.filter(F.split(query, "&"), lambda f: (f != "") & ~f.rlike(r"^(utm_\w*|ref|fbclid|gclid)(=|\z)"))
    kept = F.array_join(F.sort_array(fields), "&")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"/+\z", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest of the ``(action, host/path)`` rules that fits, as a struct, else null. A rule fits
    its host and all subdomains, if the path starts with the rule's."""
    found = F.lit(None)
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """``(page_id, host, path, rule, listed, verdict)`` for every row of ``pages`` (page_id, url).

    ``listed`` holds URLs to block in its column ``url``, in any spelling. A rule that fits decides
    (``rules`` is a short list of settings); without one, listed URLs are blocked and others
    allowed. A null or hostless URL is never listed. Repeated rows each get a result row; nulls and
    repeats in the list change nothing. Other columns are ignored.
    """
    spark = pages.sparkSession
    keys = listed.select(canonical_url(F.col("url")).alias("key")).where("key is not null").distinct()
    blocks = spark.sparkContext.broadcast(bloom_filter(keys.select(F.xxhash64("key").alias("h")), "h"))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        return pd.Series(might_contain(blocks.value, hashes.to_numpy(np.int64).view(np.uint64)))

    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("key"))
    judged = judged.withColumn("maybe", F.col("key").isNotNull() & possible(F.coalesce(F.xxhash64("key"), F.lit(0))))
    hits = judged.where("maybe").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    every = judged.where("not maybe").withColumn("listed", F.lit(False)).unionByName(hits)
    rule = matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,action:string>")
    every = every.select("page_id", "host", "path", F.coalesce("listed", F.lit(False)).alias("listed"), rule.alias("fits"))
    return every.select("page_id", "host", "path", "fits.rule", "listed", F.coalesce("fits.action", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
