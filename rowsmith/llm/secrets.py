"""Find leaked credentials in texts, with false positives removed by a random forest.

Any long run of key characters is a candidate, and so is whatever is assigned to a name like
password, secret, key or token or stands as password in a URL. The forest judges it by its length, its changes
between kinds of characters, how much of it dictionary words cover, whether it is part of a path,
and the words beside it. It is trained on findings that people have labelled. Everything runs in
Spark's own expressions and its machine-learning library."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE = r"\b[A-Za-z0-9_+/-]{16,}+={0,2}"
#: Characters of text kept on either side of a candidate.
CONTEXT = 60
#: A name for credentials, perhaps inside a longer one, up to the assigned value or its opening quote.
_ASSIGNMENT = r"(?i:passw(?:or)?d|passphrase|pwd|secret|key|token)[\w.-]*+[\"'\])]*+\s*+(?:=>|:=|={1,3}|:)\s*+[\"']?+"
#: A quoted value ends at its quote. Any other ends at white space, or where the next name is assigned.
_VALUE = (
    r"(?!(?<=\")\"|(?<=')')(?:(?<=\").+?(?<!\\)(?=\")|(?<=').+?(?<!\\)(?=')"
    r"|\S+?(?=\s|\z|[&;,][\"']?[\w.-]{1,60}[\"']?[=:]))"
)
#: A URL's password ends at the last @ before the path, or at the first @ if it holds a slash itself.
_URL_USER, _URL_PASSWORD = r"://[^\s/:@]*+:", r"(?:[^\s/?#]+(?=@)|[^\s@]+(?=@))"
_AFTER = rf"([\s\S]{{0,{CONTEXT}}})"
#: Group 1 is the candidate, group 2 the text after it. The first pattern's match is the candidate; the
#: others match only what leads to it, so that a value may hold further assignments.
PATTERNS = [rf"({CANDIDATE})(?={_AFTER})", rf"{_ASSIGNMENT}(?=({_VALUE}){_AFTER})", rf"{_URL_USER}(?=({_URL_PASSWORD}){_AFTER})"]
#: Words of the dictionary: the most frequent ones of the labelled findings' surroundings.
DICTIONARY_WORDS = 200
NEIGHBOUR_BUCKETS = 64
#: The forest is fitted on about this many labelled findings, drawn by hash.
TRAINING_FINDINGS = 20_000
_NUMBERS = ["length", "digits", "capitals", "kind_changes", "case_changes", "vowels", "coverage", "slashes", "in_path", "assigned", "quoted"]
#: So many earlier matches, of four characters or more each, fill the context.
_EARLIER = -(-CONTEXT // 4)


@dataclass
class SecretModel:
    """The dictionary as a pattern, and the fitted forest."""

    dictionary: str
    forest: PipelineModel


def _features(findings: DataFrame, dictionary: str) -> DataFrame:
    """Add the forest's inputs to findings (before, candidate, after)."""
    text, size = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    uncovered = F.length(F.regexp_replace(F.lower(text), dictionary, ""))
    values = {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "kind_changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "vowels": share("[aeiouAEIOU]"),
        "coverage": 1 - uncovered / size,
        "slashes": share("/"),
        "in_path": F.col("before").rlike(r"(://|[./\\])\S*\z").cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?\z").cast("double"),
        "quoted": (F.col("before").rlike(r"[\"']\z") & F.col("after").rlike("^[\"']")).cast("double"),
    }
    words = F.regexp_extract_all(F.lower("before"), F.lit(r"[\p{L}]+"), F.lit(0))
    near = F.concat(F.slice(F.concat(F.array(F.lit(""), F.lit("")), words), -2, 2), F.slice(F.regexp_extract_all(F.lower("after"), F.lit(r"[\p{L}]+"), F.lit(0)), 1, 1))
    return findings.withColumns(values).withColumn("near", near)


def train_secret_model(labelled: DataFrame, seed: int = 1) -> SecretModel:
    """Fit a forest on ``labelled`` findings (before, candidate, after, secret); rows with a null
    don't count. Without both real and false findings there is nothing to learn and it raises."""
    rows = labelled.select("before", "candidate", "after", "secret").dropna()
    rows = rows.withColumn("label", F.col("secret").cast("double"))
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        raise ValueError("labelled findings must hold both real and false ones")
    draw = F.pmod(F.xxhash64("before", "candidate", "after"), F.lit(1 << 30)) / (1 << 30)
    rows = rows.where(draw <= TRAINING_FINDINGS / sum(counts.values()))
    words = rows.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    dictionary = "|".join(sorted((r.word for r in common), key=lambda w: (-len(w), w))) or r"(?!)"
    steps = [
        HashingTF(numFeatures=NEIGHBOUR_BUCKETS, inputCol="near", outputCol="near_counts"),
        VectorAssembler(inputCols=[*_NUMBERS, "near_counts"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, subsamplingRate=0.7, seed=seed),
    ]
    return SecretModel(dictionary, Pipeline(stages=steps).fit(_features(rows, dictionary)))


def find_candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, start, before, candidate, after)`` for every candidate in ``documents`` (doc_id,
    text); start counts characters from 0."""
    text, pattern, leads = F.col("text"), F.col("pattern"), F.col("kind") > 0
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = rows.select("*", F.posexplode(F.array(*map(F.lit, PATTERNS))).alias("kind", "pattern")).where(F.regexp_like(text, pattern))
    groups = [F.regexp_extract_all(text, pattern, F.lit(i)).alias(name) for i, name in enumerate(["match", "candidate", "after"])]
    cut = rows.select("row", "doc_id", "kind", F.split(text, pattern, -1).alias("rest"), *groups)
    tail = F.zip_with("rest", "match", lambda rest, match: F.right(F.concat(rest, F.coalesce(match, F.lit(""))), F.lit(CONTEXT)))
    cut = cut.withColumn("tails", tail)

    def finding(found: Column, i: Column) -> Column:
        rest = F.get("rest", i)
        earlier = F.array_join(F.slice("tails", F.greatest(i - _EARLIER, F.lit(0)) + 1, F.least(i, F.lit(_EARLIER))), "")
        return F.struct(
            i.alias("i"),
            (F.length(rest) + F.length(found.match)).alias("step"),
            F.right(F.concat(earlier, rest, F.when(leads, found.match).otherwise("")), F.lit(CONTEXT)).alias("before"),
            found.candidate.alias("candidate"),
            found.after.alias("after"),
        )

    found = cut.select("row", "doc_id", "kind", F.explode(F.transform(F.arrays_zip("match", "candidate", "after"), finding)).alias("f"))
    end = F.sum("step").over(Window.partitionBy("row", "kind").orderBy("i"))
    placed = found.select("row", "doc_id", "kind", "f.*").repartition("row").withColumn("start", end - F.when(leads, 0).otherwise(F.length("candidate")))
    # Several patterns may find the same place.
    return placed.dropDuplicates(["row", "start", "candidate"]).select("doc_id", "start", "before", "candidate", "after")


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """``(doc_id, start, length, digest, score, secret)`` for every candidate in ``documents``.

    score is the forest's probability of a real credential, and ``secret`` tells if it is the likelier
    case. The candidate itself is given only as SHA-256. Null and empty texts have no candidates;
    repeated rows each report theirs. Other columns are ignored.
    """
    judged = model.forest.transform(_features(find_candidates(documents), model.dictionary))
    score = vector_to_array("probability")[1]
    return judged.select("doc_id", "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("digest"), score.alias("score"), (score > 0.5).alias("secret"))
