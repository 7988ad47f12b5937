"""Mixing documents to target weights of domains they belong to by degrees.

A classifier trained on labelled documents gives every document a probability for each
domain. A projected-gradient solver then finds nonnegative rates, one for each document,
under which the expected number of words in every domain meets its target. Each step needs
only sums over all documents, so nothing but a few numbers for each domain leaves Spark.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.llm.tables import text_key
from devicelake.llm.words import text_slices, word_hashes
from devicelake.session import new_run_dir, ship_package

BUCKETS = 1 << 16
STEPS = 400
POSTERIORS = "doc_id long, text_key long, n_words long, posteriors array<double>"


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the text and bucket of every distinct word, and the texts' word counts."""
    for _, raw, starts in text_slices(texts):
        words, first = word_hashes(raw, starts)
        counts = np.diff(first)
        pairs = np.unique((np.repeat(np.arange(len(counts)), counts) << 16) | (words >> np.uint64(48)).astype(np.int64))
        yield pairs >> 16, pairs & (BUCKETS - 1), counts


@dataclass(frozen=True)
class Classifier:
    """A softmax over the average weight of a text's distinct words."""

    domains: list[str]
    weights: np.ndarray  # a row for each bucket and a last one for the bias

    def posteriors(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        sizes = np.sqrt(np.maximum(1, np.bincount(rows, minlength=n)))
        scores = np.stack([np.bincount(rows, self.weights[buckets, d], n) for d in range(len(self.domains))], axis=1) / sizes[:, None]
        scores += self.weights[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(documents: DataFrame, labels: DataFrame, sample: int = 6_000) -> Classifier | None:
    """Fit a classifier on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``domain``; of several labels the least counts, null ones
    don't. Without any label there is no classifier.
    """
    chosen = labels.filter("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    words = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for rows, buckets, counts in features(batch.column(1)):
                cuts = np.searchsorted(rows, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), pa.ListArray.from_arrays(
                    pa.array(cuts), pa.array(buckets.astype(np.int32)))], names=["domain", "buckets"])
                row += len(counts)

    found = words.mapInArrow(run, "domain string, buckets array<int>").toArrow().combine_chunks()
    if not len(found):
        return None
    domains = sorted(set(found["domain"].to_pylist()))
    truth = np.array([domains.index(d) for d in found["domain"].to_pylist()])
    lists = found["buckets"].combine_chunks()
    buckets = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(found)), lists.value_lengths().to_numpy(zero_copy_only=False))
    weights = np.zeros((BUCKETS + 1, len(domains)))
    before = weights
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(rows, minlength=len(found))))[rows]
    # Accelerated gradient descent: words that tell domains apart gain weight ahead of chance ones.
    for step in range(STEPS if len(domains) > 1 else 0):
        ahead = weights + step / (step + 3) * (weights - before)
        off = Classifier(domains, ahead).posteriors(rows, buckets, len(found))
        off[np.arange(len(found)), truth] -= 1
        slope = np.stack([np.append(np.bincount(buckets, off[rows, d] * scale, BUCKETS), off[:, d].sum()) for d in range(len(domains))], axis=1)
        before, weights = weights, ahead - slope / len(found) - 1e-6 * ahead
    return Classifier(domains, weights)


def posteriors(documents: DataFrame, classifier: Classifier, folder: str) -> DataFrame:
    """``doc_id, text_key, n_words, posteriors`` of every document, stored in ``folder``."""
    shared = documents.sparkSession.sparkContext.broadcast((classifier.domains, classifier.weights.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = Classifier(*shared.value)
        for batch in batches:
            row = 0
            for rows, buckets, counts in features(batch.column(2)):
                p = use.posteriors(rows, buckets, len(counts))
                cuts = np.arange(0, p.size + 1, p.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(row, len(counts)) for c in batch.columns[:2]], pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(p.ravel()))],
                    names=["doc_id", "text_key", "n_words", "posteriors"])
                row += len(counts)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(run, POSTERIORS).write.parquet(folder)
    return documents.sparkSession.read.schema(POSTERIORS).parquet(folder)


def _rates(p: np.ndarray, steps: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each document's rate after all steps from 1, projected to zero or more after each, and the
    place ahead of it, carried on by momentum, from which the next step starts."""
    rates = ahead = np.ones(len(p))
    for k, step in enumerate(steps):
        new = np.maximum(0.0, ahead - p @ step)
        rates, ahead = new, new + k / (k + 3) * (new - rates)
    return rates, ahead


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def solve(rows: DataFrame, weights: np.ndarray, accuracy: float = 1e-3) -> tuple[list[np.ndarray], np.ndarray]:
    """Projected gradient descent on the squared distance between expected domain totals and their
    targets. Returns its steps, and the remaining distances as shares of the greatest target.

    The gradient of a document's rate is a mix of its domains' distances, so a step is one number for
    each domain. Every pass sends the short list of steps to the tasks, where each document
    replays them and is projected after each. Distances are measured relative to the domain's words,
    which makes small domains converge as fast as large ones; the step length is the inverse of the
    greatest curvature, and momentum keeps the passes few. The domain with the greatest weight
    keeps its words, which sets the targets of the others. The descent ends at the asked accuracy,
    or where ten steps no longer help since the targets can't be met."""
    d = len(weights)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        """Domain totals at the rates, those at the place ahead, and the curvature."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((d + 2, d))
            for batch in batches:
                p, n = _matrix(batch.column(1), d), batch.column(0).to_numpy()
                total += np.vstack([*_rates(p, steps), p.T]) * n @ p
            yield pa.RecordBatch.from_pydict({f"s{k}": [x] for k, x in enumerate(total.ravel())})

        parts = rows.select("n_words", "posteriors").mapInArrow(run, ", ".join(f"s{k} double" for k in range(d * d + 2 * d)))
        return np.array([x or 0.0 for x in parts.agg(*[F.sum(c) for c in parts.columns]).first()]).reshape(d + 2, d)

    steps: list[np.ndarray] = []
    now, ahead, *curve = totals(steps)
    lead = int(np.argmax(weights))
    if not now[lead]:
        return steps, np.zeros(d)
    size = now[lead]
    target = np.where(now > 0, weights / weights[lead] * size, 0.0)
    scale = np.where(now > 0, now, 1.0)
    length = 1 / np.linalg.eigvalsh(np.array(curve) / np.sqrt(np.outer(scale, scale))).max()
    left = [np.abs(now - target).max()]
    best = now
    while min(left) > accuracy * size and (len(left) <= 10 or min(left[-10:]) < 0.95 * min(left[:-10])):
        steps.append(length * (ahead - target) / scale)
        now, ahead, *_ = totals(steps)
        left.append(np.abs(now - target).max())
        best = now if left[-1] == min(left) else best
    return steps[: int(np.argmin(left))], (best - target) / size


def mixing_rates(documents: DataFrame, labels: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """``doc_id, text_key, n_words, posteriors, rate`` for every row of ``documents``; ``text_key`` is a
    hash of the text and ``posteriors`` maps domains to probabilities.

    ``weights`` gives each domain's share of words; a domain without one should vanish. A
    document at rate 0.3 belongs into the mix with probability 0.3, one at 2 twice. Without
    labels there are no domains and every rate is 1. A null or empty text has no words and the
    prior probabilities. Each row is treated by itself; other columns are ignored. A warning tells
    which domains have no documents, and which stay more than a hundredth off their targets.
    """
    spark = documents.sparkSession
    ship_package(spark)
    classifier = train(documents, labels)
    if classifier is None:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), F.lit(None).cast("long").alias("n_words"),
                                F.lit(None).cast("map<string,double>").alias("posteriors"), F.lit(1.0).alias("rate"))
    rows = posteriors(documents, classifier, new_run_dir(spark, "posteriors"))
    steps, left = solve(rows, np.array([float(weights.get(d, 0.0)) for d in classifier.domains]))
    missed = {d: "no documents" for d, w in weights.items() if w and d not in classifier.domains}
    missed |= {d: f"{x:+.3f}" for d, x in zip(classifier.domains, left, strict=True) if abs(x) > 0.01}
    if missed:
        warnings.warn(f"mixing targets not met (distances as shares of the greatest): {missed}", stacklevel=2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates, _ = _rates(_matrix(batch.column(3), len(classifier.domains)), steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates)], names=["doc_id", "text_key", "n_words", "posteriors", "rate"])

    names = F.array(*[F.lit(d) for d in classifier.domains])
    return rows.mapInArrow(run, POSTERIORS + ", rate double").withColumn("posteriors", F.map_from_arrays(names, "posteriors"))
