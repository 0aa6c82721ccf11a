"""Language of every word and text by a linear-chain conditional random field.

A word scores each language by its affixes, its n-grams and, if the training texts hold it, itself;
learned transitions tell how likely the next word changes the language. Forward-backward gives each
word's probabilities given the whole text. All features are hashes of UTF-8 byte spans, so a batch
of texts is scored in a few array operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.arrays import byte_chunks, byte_codes, prefix_sums, summed_hashes, word_spans
from rowsmith.sources import read_table

#: Training reads about this many snippets of each language, of SNIPPET_CHARS characters each.
SNIPPETS = 500
SNIPPET_CHARS = 400
UNDETERMINED = "und"
AFFIX_BYTES = 4
GRAM_BYTES = (2, 3, 4)
BUCKETS = 1 << 17
ROUNDS = 60
#: Different words whose features are in memory at once.
BLOCK_WORDS = 20_000

#: ASCII letters, and every byte of a character outside ASCII.
_WORD_BYTES = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
_ASCII_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_CODES = byte_codes(11, fold_case=True)


@dataclass
class LanguageModel:
    """Languages, weight of each feature bucket for each of them, and transition scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, one word after another, and where each word's begin. ``sums`` are
    the prefix sums of the text's byte codes."""
    size, n = ends - starts, np.arange(len(starts))
    owners, found = [n], [summed_hashes(sums, starts, ends)]
    for k in range(1, AFFIX_BYTES + 1):
        long = n[size > k]
        owners += [long, long]
        found += [summed_hashes(sums, starts[long], starts[long] + k) + np.uint64(k), summed_hashes(sums, ends[long] - k, ends[long]) + np.uint64(16 + k)]
    for k in GRAM_BYTES:
        count = np.maximum(size - k + 1, 0)
        owner = np.repeat(n, count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + starts[owner]
        owners.append(owner)
        found.append(summed_hashes(sums, at, at + k) + np.uint64(32 + k))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)[order], np.searchsorted(owner[order], n)


def word_scores(model: LanguageModel, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Score of each language for every word by itself."""
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    for at in range(0, len(starts), BLOCK_WORDS):
        part = slice(at, at + BLOCK_WORDS)
        buckets, begins = word_features(sums, starts[part], ends[part])
        scores[part] = np.add.reduceat(model.weights[buckets], begins)
    return scores


def forward_backward(scores: np.ndarray, rows: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for every word, and the expected number of each transition.
    ``rows`` has each sequence's first word, and the number of words as last entry."""
    n, labels = scores.shape
    local = np.exp(scores - scores.max(1, keepdims=True)) if n else scores
    step = np.exp(transitions - transitions.max())
    length = np.diff(rows)
    order = np.argsort(-length, kind="stable")
    first, length = rows[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), "left")
    ahead, behind = np.empty_like(local), np.ones_like(local)
    before = None
    for t in range(longest):
        at = first[: active[t]] + t
        now = local[at] if before is None else local[at] * (before[: active[t]] @ step)
        before = now / now.sum(1, keepdims=True)
        ahead[at] = before
    pairs = np.zeros((labels, labels))
    for t in range(longest - 1, 0, -1):
        at = first[: active[t]] + t
        after = local[at] * behind[at]
        now = after @ step.T
        scale = 1 / now.sum(1, keepdims=True)
        behind[at - 1] = now * scale
        weight = (ahead[at - 1] * now).sum(1, keepdims=True)
        pairs += (ahead[at - 1] / weight).T @ after * step
    both = ahead * behind
    return both / both.sum(1, keepdims=True), pairs


def fit(snippets: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Learn a model from ``(language, text)`` snippets by gradient steps on the likelihood.

    The snippets are cut into short runs of words and strung together in random order, so that the
    training text switches languages."""
    rng = np.random.default_rng(seed)
    languages = sorted({x for x, _ in snippets})
    runs = []
    for language, text in snippets:
        words = text.split()
        while words:
            size = int(rng.integers(5, 40))
            runs.append((languages.index(language), " ".join(words[:size])))
            words = words[size:]
    runs = [runs[i] for i in rng.permutation(len(runs))]
    data = pa.array([text for _, text in runs], pa.large_string())
    if not runs:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    ((_, _, data, rows),) = byte_chunks(data, 1 << 40)
    starts, ends, rows = word_spans(data, rows, _WORD_BYTES)
    truth = np.repeat([label for label, _ in runs], np.diff(rows))
    rows = np.append(rows[:-1:5], rows[-1])
    sums = prefix_sums(_CODES[data])
    _, one, kind = np.unique(summed_hashes(sums, starts, ends), return_index=True, return_inverse=True)
    buckets, begins = word_features(sums, starts[one], ends[one])
    owner = np.repeat(np.arange(len(one)), np.diff(np.append(begins, len(buckets))))
    count = len(languages)
    wanted = np.eye(count)[truth]
    inner = np.ones(len(truth), bool)
    inner[rows[:-1][rows[:-1] < len(truth)]] = False
    steps = np.flatnonzero(inner)
    seen = np.zeros((count, count))
    np.add.at(seen, (truth[steps - 1], truth[steps]), 1)

    values = [np.zeros((BUCKETS, count)), np.zeros((count, count))]
    speed, force = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for k in range(1, ROUNDS + 1):
        scores = np.add.reduceat(values[0][buckets], begins) if len(begins) else np.zeros((0, count))
        found, pairs = forward_backward(scores[kind], rows, values[1])
        error = np.stack([np.bincount(kind, (wanted - found)[:, i], len(one)) for i in range(count)], 1)
        slopes = [np.stack([np.bincount(buckets, error[owner, i], BUCKETS) for i in range(count)], 1) - 0.1 * values[0], seen - pairs - 0.1 * values[1]]
        for value, slope, m, v in zip(values, slopes, speed, force, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value += 0.1 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return LanguageModel(languages, values[0].astype(np.float32), values[1])


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of ``labelled`` (doc_id, text, lang).

    About ``SNIPPETS`` texts of each language are drawn by a hash of doc_id, and of each a snippet
    from a hashed place. Rows without a language or text don't count."""
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return fit([])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, SNIPPETS / r["count"]))])
    at = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.greatest(F.lit(1), F.length("text") - SNIPPET_CHARS)) + 1
    chosen = rows.where(draw <= share[F.col("lang")]).select("lang", F.substring("text", at.cast("int"), F.lit(SNIPPET_CHARS)).alias("text"), "doc_id")
    return fit([(r.lang, r.text) for r in sorted(chosen.collect(), key=lambda r: (r.lang, r.doc_id or 0, r.text))])


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, certainty, runs)`` for every row of ``documents`` (doc_id, text).

    ``runs`` lists the word number and language at which each run of one language begins, words
    being runs of letters. lang_pred has the most words by probability and score is its share.
    certainty is the mean probability of each word's own likeliest language, however many there are. A
    null text or one without a letter is ``und`` with score and certainty 0, as is every text under a model that saw no
    language. Repeated rows each get a result row. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        model = shared.value
        names = pa.array([*model.languages, UNDETERMINED])
        count = len(model.languages)
        for batch in batches:
            for first, last, data, rows in byte_chunks(batch.column(1)):
                bytes_at = rows
                starts, ends, rows = word_spans(data, rows, _WORD_BYTES)
                if not count or not len(starts):
                    rows = np.zeros_like(rows)
                    starts = starts[:0]
                best, score, certainty = np.full(last - first, count), np.zeros(last - first), np.zeros(last - first)
                changes = label = np.zeros(0, np.int64)
                if len(starts):
                    sums = prefix_sums(_CODES[data])
                    _, one, kind = np.unique(summed_hashes(sums, starts, ends), return_index=True, return_inverse=True)
                    found, _ = forward_backward(word_scores(model, sums, starts[one], ends[one])[kind], rows, model.transitions)
                    sums = np.concatenate([np.zeros((1, count)), np.cumsum(found, 0)])
                    shares = (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(np.diff(rows), 1)[:, None]
                    sure = np.concatenate(([0], np.cumsum(found.max(1))))
                    sure = (sure[rows[1:]] - sure[rows[:-1]]) / np.maximum(np.diff(rows), 1)
                    letters = np.concatenate(([0], np.cumsum(_ASCII_LETTERS[data])))
                    plain = letters[bytes_at[1:]] > letters[bytes_at[:-1]]
                    for i in np.flatnonzero(~plain & (np.diff(rows) > 0)):
                        plain[i] = any(map(str.isalpha, data[bytes_at[i] : bytes_at[i + 1]].tobytes().decode()))
                    best = np.where(plain, shares.argmax(1), count)
                    score = np.where(plain, np.clip(shares.max(1), 0, 1), 0)
                    certainty = np.where(plain, np.clip(sure, 0, 1), 0)
                    label = found.argmax(1)
                    new = np.concatenate(([True], label[1:] != label[:-1]))
                    new[rows[:-1][np.diff(rows) > 0]] = True
                    new &= np.repeat(plain, np.diff(rows))
                    changes = np.flatnonzero(new)
                    label = label[changes]
                row = np.searchsorted(rows, changes, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array((changes - rows[row]).astype(np.int32)), names.take(pa.array(label))], ["word", "lang"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(changes, rows).astype(np.int32)), runs)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], names.take(pa.array(best)), pa.array(score), pa.array(certainty), runs], names=schema.names)

    schema = documents.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("certainty", "double")
    schema = schema.add("runs", documents.sparkSession.createDataFrame([], "runs array<struct<word:int,lang:string>>").schema["runs"].dataType)
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a third of them is."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def identify_languages(documents: DataFrame) -> DataFrame:
    """Train on the labelled documents that aren't held out, then label every document."""
    return label_languages(documents, train_language_model(documents.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True)))))


def identify_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    found = identify_languages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
