"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.columns import append_columns
from gridtally.llm.linear import minimise, slots_of
from gridtally.llm.storage import stored

#: Bytes per n-gram.  Long ones hold a word's start with the space before it.
SIZES = (4, 6, 8)
#: Hash slots, as a power of two.
BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` (ascending) are the n-grams used, ``weights`` their pull towards toxic."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def _spaced(text: str | None) -> bytes:
    """Lower-cased words with one space around each, so that n-grams see where words begin and end."""
    return b" " + b" ".join((text or "").lower().encode().split()) + b" "


def _features(text: str | None, chosen: np.ndarray) -> tuple[np.ndarray, float]:
    """Which of the ``chosen`` slots occur in ``text``, and the value each has in a text of this length."""
    table = np.zeros(1 << BITS, bool) if len(chosen) == 0 else _lookup(chosen)
    spaced, found, total = _spaced(text), [np.empty(0, np.uint64)], 0
    for slots in slots_of(spaced, SIZES, BITS):
        total += len(slots)
        found.append(np.unique(slots[table[slots]]))
    return np.searchsorted(chosen, np.unique(np.concatenate(found))), 5.0 / max(total, 1) ** 0.25


_LOOKUPS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _lookup(chosen: np.ndarray) -> np.ndarray:
    """A yes-or-no table of all slots, kept for the latest model of this process."""
    held = _LOOKUPS.get(0)
    if held is None or held[0] is not chosen:
        table = np.zeros(1 << BITS, bool)
        table[chosen] = True
        _LOOKUPS[0] = held = (chosen, table)
    return held[1]


def train_toxicity(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000, kept_slots: int = 8_192, penalty: float = 1e-3
) -> ToxicityModel:
    """Fit a model on ``documents`` (doc_id, text) marked by ``labels`` (doc_id, toxic).

    Spark tasks work out each step over the stored examples; the driver holds
    only the weights.  It learns from at most ``sample_rows`` labelled documents, chosen by a hash
    of their ids; rows without an id or a label don't take part.  With no
    labelled row, or one class alone, every text gets the share of toxic rows
    (0.5 without any).
    """
    tasks = documents.sparkSession.sparkContext.defaultParallelism
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = stored(texts.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(tasks), "toxicity-sample")

    def count(batches):
        counts, rows = np.zeros((2, 1 << BITS), np.int32), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen = [np.unique(s) for s in slots_of(_spaced(text), SIZES, BITS)]
                if seen:
                    counts[int(toxic > 0), np.unique(np.concatenate(seen))] += 1
                rows[int(toxic > 0)] += 1
        yield pa.RecordBatch.from_pydict({"rows": [rows], "counts": [zlib.compress(counts.tobytes(), 1)]})

    totals, rows = np.zeros((2, 1 << BITS)), np.zeros(2)
    for part in examples.mapInArrow(count, "rows array<long>, counts binary").collect():
        totals += np.frombuffer(zlib.decompress(part["counts"]), np.int32).reshape(totals.shape)
        rows += part["rows"]
    if rows.min() == 0:
        odds = float(np.log((rows[1] + 0.5) / (rows[0] + 0.5)))
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), odds)
    ratio = np.log((totals[1] + 1) / (rows[1] + 2)) - np.log((totals[0] + 1) / (rows[0] + 2))
    telling = np.abs(ratio) * np.sqrt(totals.sum(axis=0))
    chosen = np.sort(np.argsort(-telling, kind="stable")[:kept_slots]).astype(np.uint64)

    def design(batches):
        for batch in batches:
            found = [_features(text, chosen) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "slots": [f.astype(np.int32).tobytes() for f, _ in found],
                "value": [v for _, v in found],
                "toxic": batch.column("toxic"),
            })

    designed = stored(examples.mapInArrow(design, "slots binary, value double, toxic int"), "toxicity-features")
    scale = ratio[chosen.astype(np.int64)]
    weights = minimise(lambda at: _slope(designed, scale, at, penalty, int(rows.sum())), len(chosen) + 1)
    return ToxicityModel(chosen, weights[:-1] * scale, float(weights[-1]))


def _slope(designed: DataFrame, scale: np.ndarray, weights: np.ndarray, penalty: float, count: int) -> tuple[float, np.ndarray]:
    """Mean logistic loss with a ridge penalty, and its gradient, of ``weights`` (the last one is the intercept)."""
    pull = weights[:-1] * scale

    def run(batches):
        loss, gradient = 0.0, np.zeros(len(weights))
        for batch in batches:
            for slots, value, toxic in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = np.frombuffer(slots, np.int32)
                margin = weights[-1] + value * pull[found].sum()
                wanted = float(toxic > 0)
                loss += np.logaddexp(0.0, margin) - wanted * margin
                error = 0.5 * (1.0 + np.tanh(margin / 2)) - wanted
                gradient[found] += error * value
                gradient[-1] += error
        yield pa.RecordBatch.from_pydict({"loss": [float(loss)], "gradient": [gradient.tobytes()]})

    parts = designed.mapInArrow(run, "loss double, gradient binary").collect()
    gradient = sum(np.frombuffer(p["gradient"]) for p in parts) / count
    gradient[:-1] = gradient[:-1] * scale + penalty * weights[:-1]
    return sum(p["loss"] for p in parts) / count + penalty / 2 * float(weights[:-1] @ weights[:-1]), gradient


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    Only ``text`` is looked at, whole.  A null text scores as an empty one.
    """
    slots, weights, intercept = model.slots, model.weights, model.intercept

    def compute(texts: Sequence[str | None]):
        scores = []
        for text in texts:
            found, value = _features(text, slots)
            scores.append(float(1.0 / (1.0 + np.exp(-(intercept + value * weights[found].sum())))))
        return scores, [int(s >= threshold) for s in scores]

    return append_columns(documents, ["text"], "score double, predicted int", compute)
