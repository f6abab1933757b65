"""Severity of toxic language: ordinal regression on the words of a text.

The features of a text are its words and the beginnings of its words, by which
rare and inflected forms of a toxic word are known. A cumulative-link model has
one weight per feature and one threshold per grade:
P(grade >= k) = sigmoid(weights * features - threshold k). The thresholds share
the weights, so few labels of the higher grades are enough. A document's
severity is the expected grade, the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import in_small_batches
from edimatch.llm.text_arrays import NOT_ALPHANUMERIC, Words, ascii_lower, blocks, string_buffers, word_beginnings

#: Graded documents that the model learns from, about.
SAMPLE_DOCUMENTS = 20_000
#: Features that the model weighs, the most telling ones.
FEATURES = 2048
#: Documents that a feature is in at least. A toxic word of a language with few labels is in no more.
LEAST_DOCUMENTS = 3
#: Standard deviations by which a feature's share of toxic documents differs from that of all.
LEAST_DEVIATIONS = 4
#: Letters of a word's beginning.
BEGINNING = 5
#: Different telling features from which on a text that is only labelled toxic is of grade 2, and of grade 3.
SEVERE_FEATURES = (6, 12)


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: row range, and row and hash of each word and of each word's beginning."""
    data, offsets = string_buffers(pc.utf8_lower(column))
    fold = ascii_lower()
    for a, b in blocks(offsets):
        block = data[offsets[a] : offsets[b]]
        words = Words(block, offsets[a : b + 1] - offsets[a], NOT_ALPHANUMERIC, fold)
        hashes = np.stack([words.hashes, word_beginnings(block, words, fold, BEGINNING)], axis=1)
        yield a, b, np.repeat(words.rows(), 2), hashes.ravel()


@dataclass
class SeverityModel:
    #: Hashes of the features in ascending order, and the weight of each.
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each score (rows) and each grade from 1 on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, rows, hashes in _features(batch.column("text")):
            ends = np.searchsorted(rows, np.arange(b - a + 1))
            yield pa.record_batch(
                {
                    "grade": batch.column("grade").slice(a, b - a),
                    "features": pa.array([np.unique(hashes[x:y]).astype(np.int64) for x, y in zip(ends[:-1], ends[1:])], pa.list_(pa.int64())),
                }
            )


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, steps: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by proximal gradient descent with momentum on sparse 0/1 features.

    An absolute penalty keeps features at weight 0 that explain only a few documents.
    """
    penalty = 0.5 / len(grades)
    top = int(grades.max(initial=1))
    reached = grades[:, None] >= np.arange(1, top + 1)
    share = np.clip(reached.mean(axis=0), 1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(features), np.log((1 - share) / share)
    speed_w, speed_t = np.zeros(features), np.zeros(top)
    model = SeverityModel(np.zeros(0), weights, thresholds)
    for _ in range(steps):
        scores = np.bincount(rows, weights[columns], minlength=len(grades))
        model.thresholds = thresholds
        error = model.at_least(scores) - reached
        slope = np.bincount(columns, error.sum(axis=1)[rows], minlength=features) / len(grades)
        speed_w = 0.9 * speed_w - slope
        speed_t = 0.9 * speed_t + error.mean(axis=0)
        weights = weights + speed_w
        weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty, 0)
        thresholds = np.maximum.accumulate(thresholds + speed_t)
    return weights, thresholds


def train(
    graded: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    features: int = FEATURES,
    severe_features: tuple[int, ...] = SEVERE_FEATURES,
) -> SeverityModel:
    """Learn from the ``text`` and ``grade`` (0 upwards) of graded documents.

    About ``sample_documents`` different pairs of text and grade are used,
    chosen by the hash of the text, so a text that is repeated often weighs no
    more than others. Rows without a text or a grade are left out.

    Grades above 1 are learned as they are given. Where the labels only tell
    toxic (1) from other texts (0), ``severe_features`` states what a higher
    grade means: a toxic text is of grade 2, 3 and so on from these numbers of
    different telling features on. An empty tuple leaves the two grades.
    """
    rows = in_small_batches(graded).select(F.col("text").cast("string"), F.col("grade").cast("int")).where("text IS NOT NULL AND grade IS NOT NULL")
    share = min(1.0, sample_documents / max(1, rows.count()))
    while True:
        chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
        sample = chosen.mapInArrow(_sample_features, "grade int, features array<long>").persist()
        total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("grade") > 0).cast("int")), F.lit(0))).first()
        if share == 1 or 2 * total >= sample_documents:
            break
        # Many rows repeat a text, so there is room for more different ones.
        sample.unpersist()
        share = min(1.0, 2 * share)
    if not total or toxic in (0, total):
        sample.unpersist()
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, -50.0 if toxic else 50.0))
    # How much more often toxic documents have a feature than others, in standard deviations.
    base = toxic / total
    seen = sample.select(F.explode("features").alias("feature"), (F.col("grade") > 0).cast("int").alias("toxic")).groupBy("feature")
    telling = (
        seen.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("k"))
        .where(F.col("n") >= LEAST_DOCUMENTS)
        .withColumn("z", F.abs(F.col("k") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base)))
        .where(F.col("z") >= LEAST_DEVIATIONS)
        .orderBy(F.desc("z"), "feature")
        .limit(features)
        .select("feature")
        .toPandas()["feature"]
    )
    weighed = np.sort(telling.to_numpy(np.int64).astype(np.uint64))
    kept = F.array_intersect("features", F.lit(weighed.astype(np.int64).tolist()).cast("array<long>"))
    data = sample.select("grade", kept.alias("features")).toPandas()
    sample.unpersist()
    grades = data["grade"].to_numpy()
    counts = data["features"].str.len().to_numpy()
    if grades.max() == 1:
        grades = np.where(grades > 0, 1 + np.searchsorted(severe_features, counts, "right"), 0)
    columns = np.searchsorted(weighed, np.array([x for own in data["features"] for x in own], np.int64).astype(np.uint64))
    weights, thresholds = fit(np.repeat(np.arange(len(grades)), counts), columns, grades, len(weighed))
    return SeverityModel(weighed, weights, thresholds)


def _severity(model: SeverityModel):
    def severity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << 20) - 1)
        maybe = np.zeros(1 << 20, bool)
        maybe[(model.features & mask).astype(np.int64)] = True
        for batch in batches:
            for a, b, rows, hashes in _features(batch.column("text")):
                at = np.flatnonzero(maybe[hashes & mask])
                scores = np.zeros(b - a)
                if len(at):
                    number = np.minimum(np.searchsorted(model.features, hashes[at]), len(model.features) - 1)
                    right = model.features[number] == hashes[at]
                    pairs = np.unique(rows[at][right] * len(model.features) + number[right])
                    scores = np.bincount(pairs // len(model.features), model.weights[pairs % len(model.features)], minlength=b - a)
                chances = model.at_least(scores)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(a, b - a),
                        "severity": pa.array(chances.sum(axis=1)),
                        "toxic_probability": pa.array(chances[:, 0]),
                        "toxic": pa.array(chances[:, 0] >= 0.5),
                    }
                )

    return severity


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, severity, toxic_probability, toxic`` of every document.

    ``severity`` is the expected grade, ``toxic_probability`` that of any
    grade above 0, and ``toxic`` tells whether it is a half or more. A null or
    empty text has no words and gets what the thresholds alone say. One row is
    returned for each row, also where a ``doc_id`` repeats or is null. Other
    columns are ignored.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_severity(model), "doc_id long, severity double, toxic_probability double, toxic boolean")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, grade`` of the labelled documents: 1 if toxic, else 0."""
    graded = labels.select("doc_id", F.col("toxic").alias("grade")).where("grade IS NOT NULL")
    return docs.select("doc_id", "text").join(graded, "doc_id").select("text", "grade")
