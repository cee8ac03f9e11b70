"""Toxicity scores from a linear classifier over character n-grams.

Every distinct n-gram of a text is a feature, scaled by its naive Bayes
log-count ratio: how much more often toxic texts hold it than clean ones. A
logistic regression on the scaled features gives the score.

The classifier is fitted on a bounded sample of the labelled rows
(``sample_rows``); scoring reads every whole text in one narrow pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import code_points, mix, whole_text

#: Lengths of the character n-grams.
SIZES = (3, 4, 5)
_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` maps an n-gram's bucket to its feature, or -1; ``weights`` has one value a feature."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability that a text is toxic, between 0 and 1."""
        found = self.slots[ngram_buckets(text)]
        total = self.bias + float(self.weights[np.unique(found[found >= 0])].sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -30.0, 30.0))))


def ngram_buckets(text: str) -> np.ndarray:
    """The buckets of all character n-grams of the lower-case text, in order, with repeats."""
    chars = code_points(f" {text.lower()} ").astype(np.uint64)
    out = []
    for size in SIZES:
        count = len(chars) - size + 1
        if count < 1:
            continue
        h = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            h = h * np.uint64(0x100000001B3) + chars[k : k + count]
        out.append((mix(h) >> np.uint64(64 - _BITS)).astype(np.int64))
    return np.concatenate(out) if out else np.empty(0, dtype=np.int64)


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = np.zeros((2, 1 << _BITS), dtype=np.int32)
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[int(toxic), np.unique(ngram_buckets(text))] += 1
        held = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"bucket": held, "clean": seen[0, held], "toxic": seen[1, held]})


def _fit_logistic(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, steps: int, penalty: float):
    """Logistic regression on the given features of each row, by accelerated gradient descent."""
    width = len(scale)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.concatenate(rows) if rows else np.empty(0, dtype=np.int64)
    value = scale[col]
    norm = np.bincount(row, weights=value**2, minlength=len(rows)) + 1.0
    rate = 4.0 / (norm.mean() + 4.0 * penalty)
    weight, bias = np.zeros(width), 0.0
    ahead, ahead_bias = weight, bias
    for step in range(steps):
        total = np.bincount(row, weights=value * ahead[col], minlength=len(rows)) + ahead_bias
        error = (1.0 / (1.0 + np.exp(-np.clip(total, -30, 30))) - labels) / max(1, len(rows))
        slope = np.bincount(col, weights=value * error[row], minlength=width) + penalty * ahead
        new, new_bias = ahead - rate * slope, ahead_bias - rate * float(error.sum())
        push = step / (step + 3.0)
        ahead, ahead_bias = new + push * (new - weight), new_bias + push * (new_bias - bias)
        weight, bias = new, new_bias
    return weight * scale, bias


def train_toxicity(labelled: DataFrame, sample_rows: int = 12_000, features: int = 3_000) -> ToxicityModel:
    """Fit the classifier on ``labelled`` (doc_id, text, toxic).

    At most ``sample_rows`` rows are used, picked by a hash of their id; rows
    whose label is neither 0 nor 1 are left out. ``features`` n-grams are kept: those whose log-count
    ratio stands out most against its standard error. Without rows of both
    labels the model gives every text the share of toxic rows it saw.
    """
    chosen = (
        labelled.filter(F.col("toxic").isin(0, 1))
        .select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64(F.col("doc_id")), "doc_id")
        .limit(sample_rows)
    )
    ids = dict(chosen.toPandas().itertuples(index=False, name=None))
    spark = labelled.sparkSession
    none = ToxicityModel(np.full(1 << _BITS, -1, dtype=np.int32), np.zeros(1), -30.0)
    if not ids:
        return none
    # At most sample_rows ids, so the broadcast has a fixed bound.
    picked = F.broadcast(spark.createDataFrame(list(ids), labelled.schema["doc_id"].dataType).toDF("doc_id"))
    sample = labelled.join(picked, "doc_id", "left_semi").select(whole_text().alias("text"), F.col("toxic").cast("int").alias("toxic"))
    counts = (
        sample.mapInPandas(_document_counts, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    bad, good = max(1, sum(ids.values())), max(1, len(ids) - sum(ids.values()))
    ratio = F.log((F.col("toxic") + 1) / F.lit(bad + 2.0)) - F.log((F.col("clean") + 1) / F.lit(good + 2.0))
    strength = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.select("bucket", ratio.alias("ratio"), strength.alias("strength")).orderBy(F.desc("strength"), "bucket")
    kept = best.limit(features).toPandas()
    slots = np.full(1 << _BITS, -1, dtype=np.int32)
    slots[kept["bucket"].to_numpy()] = np.arange(len(kept))

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [slots[ngram_buckets(t)] for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "held": [np.unique(h[h >= 0]) for h in held]})

    rows = sample.mapInPandas(present, "toxic int, held array<int>").toPandas()
    weights, bias = _fit_logistic(
        [np.asarray(h, dtype=np.int64) for h in rows["held"]], rows["toxic"].to_numpy(dtype=float), kept["ratio"].to_numpy(), steps=300, penalty=1e-3
    )
    return ToxicityModel(slots, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    ``predicted`` is 1 when the score is at least 0.5. Null and empty texts
    score what the model's intercept gives; repeated rows are scored each;
    other columns are ignored. Texts are unpacked one at a time, so a task
    never holds a second copy of its batch.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.array([model.score(t.as_py()) for t in batch["text"]], dtype=float)
            predicted = (score >= 0.5).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array(predicted)], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(scores, f"doc_id {kind}, score double, predicted int")
