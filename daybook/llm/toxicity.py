"""Toxicity scores by gradient-boosted trees over a few dense features of a text.

Features are densities of a lexicon, how near its words stand to a second-person pronoun,
and rates of capitals, punctuation and disguised words. The lexicon, the trees and the
isotonic calibration of their output are all learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.tables import written
from daybook.llm.words import LOWER, NOT_SPACE, Texts, mix, places, slices, span_hashes

SAMPLE = 20_000          # labelled documents to learn from, at most about so many
LEXICON = 5_000          # terms in the lexicon, at most
STEMS = (4, 5, 6)        # bytes of a word's beginning that count as terms too
NEAR = 5                 # words between a lexicon word and a pronoun
FEATURES = ("hits", "hit_density", "weight_density", "heaviest", "near_pronoun", "capitals", "marks", "disguised")

LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!?.,;:*#@$%&")] = True
HIDING = np.zeros(256, bool)
HIDING[list(b"0123456789@$*!#")] = True
# Second-person pronouns of English, German, French and Spanish.
PRONOUNS = ("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus "
            "usted ustedes vosotros").split()


def _word_hashes(words: list[str]) -> np.ndarray:
    texts = Texts(pa.array(words))
    return np.sort(span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:], LOWER))


def terms(texts: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all runs of letters and of their beginnings, and the text of each run."""
    start, end, text = texts.spans(LETTERS)
    out = [span_hashes(texts.data, start, end, LOWER)]
    for k, size in enumerate(STEMS):
        stem = span_hashes(texts.data, start, np.minimum(end, start + size), LOWER)
        out.append(np.where(end - start >= size, mix(stem + np.uint64(k + 1)), np.uint64(0)))
    return out, text


def measure(texts: Texts, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The features of every text, a row each; all are 0 for an empty text."""
    hashes, text = terms(texts)
    weight = np.zeros(len(text))
    for keys in hashes:
        at, term = places(keys, lexicon)
        weight[at] = np.maximum(weight[at], weights[term])
    words = np.maximum(np.bincount(text, minlength=texts.n), 1)
    hit = np.flatnonzero(weight)
    pronoun = np.zeros(len(text) + 2 * NEAR + 1, np.int64)
    pronoun[places(hashes[0], _word_hashes(PRONOUNS))[0] + NEAR + 1] = 1
    before = np.cumsum(pronoun)
    near = before[hit + 2 * NEAR + 1 - (hit + 2 * NEAR + 1 >= len(before))] > before[hit]
    hits = np.bincount(text[hit], minlength=texts.n)
    heaviest = np.zeros(texts.n)
    np.maximum.at(heaviest, text[hit], weight[hit])

    start, end, owner = texts.spans()
    hiding = np.cumsum(np.append(0, HIDING[texts.data]))
    letters = np.cumsum(np.append(0, LETTERS[texts.data]))
    disguised = (hiding[end - 1] > hiding[np.minimum(start + 1, end - 1)]) & (letters[end] - letters[start] > 1) & LETTERS[texts.data[end - 1]]
    size = np.maximum(np.diff(texts.offsets), 1)
    return np.column_stack((
        np.log1p(hits), hits / words, np.bincount(text, weight, texts.n) / words, heaviest,
        np.bincount(text[hit], near, texts.n) / np.maximum(hits, 1), texts.count(UPPER[texts.data]) / size,
        texts.count(MARKS[texts.data]) / size, np.bincount(owner, disguised, texts.n) / words))


def _with_features(docs: DataFrame, lexicon: np.ndarray, weights: np.ndarray) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = measure(Texts(batch.column("text")), lexicon, weights)
            ends = pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "features", pa.ListArray.from_arrays(ends, pa.array(rows.ravel())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "text" else "features array<double>"
                       for f in docs.schema.fields)
    return docs.mapInArrow(add, fields).withColumn("features", array_to_vector("features"))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each term occurs, for every batch."""
    for batch in slices(batches):
        hashes, text = terms(Texts(batch.column("text")))
        toxic = batch.column("toxic").to_numpy() == 1
        keys, owner = np.concatenate(hashes), np.tile(text, len(hashes))
        once = np.unique(keys ^ mix(owner.astype(np.uint64)), return_index=True)[1]
        names, back = np.unique(keys[once], return_inverse=True)
        bad = np.bincount(back, toxic[owner[once]], len(names)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad),
                                          pa.array(np.bincount(back, minlength=len(names)) - bad)], ["term", "toxic", "clean"])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float             # of toxic documents: the score where nothing could be learned


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from about ``sample`` of the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    Half of them give the lexicon and half the trees and the calibration, so that the trees
    see how the lexicon does on unknown texts. Labels of one kind only give a model that
    scores every text alike.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    count, toxic = known.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < count:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), None, None, toxic / max(count, 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.withColumn("draw", draw / min(1.0, sample / count)).where("draw < 1").dropDuplicates(["doc_id"])
    rows = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "draw"),
                   "labelled-texts")

    counts = rows.where("draw < 0.5").select("text", "toxic").mapInArrow(
        _term_counts, "term long, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 4 and term <> 0")
    odds = F.log((F.col("toxic") + 0.1) / F.lit(toxic / count)) - F.log((F.col("clean") + 0.5) / F.lit(1 - toxic / count))
    found = counts.withColumn("weight", odds).where("weight > 1.5").orderBy(
        F.desc(F.col("weight") * F.log1p("toxic")), "term").limit(LEXICON).collect()
    found.sort(key=lambda r: r["term"] % (1 << 64))
    lexicon = np.array([r["term"] % (1 << 64) for r in found], np.uint64)
    weights = np.array([r["weight"] for r in found], float)

    train = written(_with_features(rows.where("draw >= 0.5"), lexicon, weights).withColumn(
        "label", F.col("toxic").cast("double")), "toxicity-features")
    fitting = train.where("draw < 0.85")
    if fitting.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, weights, None, None, toxic / count)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(fitting)
    held = trees.transform(train.where("draw >= 0.85")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw").fit(held) if held.limit(1).count() else None
    return ToxicityModel(lexicon, weights, trees, calibration, toxic / count)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` in place of its text.

    Only ``text`` (null: empty) enters the score. Other columns are kept, but for those
    named like a result.
    """
    results = ("score", "predicted", "features", "rawPrediction", "probability", "prediction", "raw")
    docs = docs.drop(*results)
    if model.trees is None:
        return docs.withColumn("score", F.lit(float(model.share))).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")).drop("text")
    found = model.trees.transform(_with_features(docs, model.lexicon, model.weights)).withColumn(
        "raw", vector_to_array("probability")[1]).drop("prediction")
    if model.calibration is not None:
        # Calibration has steps; a little of the trees' own output keeps the order within one.
        found = model.calibration.transform(found).withColumn("raw", 0.99 * F.col("prediction") + 0.01 * F.col("raw"))
    return found.withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("raw")))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")).drop(*results[2:])
