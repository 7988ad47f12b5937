"""Documents drawn so that their words are spread like those of a target collection.

Texts are split by the tokenizers library: an untrained splitter over lower-cased text (only A-Z)
returns the words with their offsets, and windows over the offsets give the features. Features fall
into buckets by their checksum. A bucket's *gain* compares its share in the target with its share in
the documents, and a document weighs as much as the gains of its features. Adding one draw of Gumbel
noise to each weight and taking the highest sums samples without replacement by weight.

Each text is split once; what later steps need of it, its buckets and their counts, is kept in the
shared folder.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from devicelake.llm.tables import ranked, text_key
from devicelake.session import new_run_dir, ship_package

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PIECE = 1 << 20
KNOWN_FEATURES = 1_000_000
_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
FEATURES = "doc_id long, text_key long, n_words long, buckets array<int>, counts array<long>"


def words_with_offsets(text: str) -> Iterator[tuple[str, int, int]]:
    """Each word of a text, lower-cased (A-Z only), with its start and end. A long text is split
    piece by piece, with cuts between words."""
    splitter = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
    low = text.encode().lower().decode()
    start = 0
    while start < len(low):
        end = len(low)
        if end - start > PIECE and (cut := _BETWEEN.search(low, start + PIECE)):
            end = cut.start()
        for word, (a, b) in splitter.pre_tokenize_str(low[start:end]):
            yield word, start + a, start + b
        start = end


def features(text: str, longest: int) -> Iterator[str]:
    """All runs of 1 to ``longest`` words, joined by one space."""
    if longest == 1:
        yield from (word for word, _, _ in words_with_offsets(text))
        return
    low, window = text.encode().lower().decode(), []
    for _, start, end in words_with_offsets(text):
        window = [*window[1 - longest :], (start, end)]
        for k in range(1, len(window) + 1):
            yield " ".join(low[a:b] for a, b in window[-k:])


def _bucketed(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        known: dict[str, int] = {}

        def bucket(feature: str) -> int:
            found = known.get(feature)
            if found is None:
                if len(known) >= KNOWN_FEATURES:
                    known.clear()
                found = known[feature] = crc32(feature.encode()) % buckets
            return found

        for batch in batches:
            for part in (batch.slice(a, 500) for a in range(0, batch.num_rows, 500)):
                found = [Counter(map(bucket, features(t or "", longest))) for t in part.column(2).to_pylist()]
                total = np.array([sum(c.values()) for c in found], dtype=np.int64)
                # n words have n + (n - 1) + ... features, down to the windows of the greatest length.
                shorter = longest * (longest - 1) // 2
                few = {sum(max(0, n - k) for k in range(longest)): n for n in range(longest)}
                words = [few[t] if t in few else (t + shorter) // longest for t in total.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(words, pa.int64()),
                     pa.array([list(c) for c in found], pa.list_(pa.int32())), pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_words", "buckets", "counts"])

    return run


def bucket_features(rows: DataFrame, folder: str, longest: int, buckets: int) -> DataFrame:
    """``doc_id, text_key, n_words, buckets, counts`` for every row with ``doc_id`` and ``text``, written
    to ``folder``. Null has no words."""
    ship_package(rows.sparkSession)
    texts = rows.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(_bucketed(longest, buckets), FEATURES).write.parquet(folder)
    return rows.sparkSession.read.schema(FEATURES).parquet(folder)


def _histogram(found: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; only one number for each bucket comes to the driver."""
    counts = found.select(F.explode(F.arrays_zip("buckets", "counts")).alias("x")).groupBy("x.buckets").agg(F.sum("x.counts").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``floor(1000 ln(...))`` of the target's share of each bucket over the documents' share, each
    count raised by one."""
    s, t, size = documents.astype(np.float64), target.astype(np.float64), len(documents)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, counts = batch.column(3), batch.column(4)
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()] * counts.flatten().to_numpy())])
            features = np.concatenate([[0], np.cumsum(counts.flatten().to_numpy())])
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(features[ends])), pa.array(np.diff(sums[ends]))],
                                             names=["doc_id", "text_key", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """``floor`` of 1000 standard Gumbel draws, fixed by seed and id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def resampled(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id, text_key, n_words, n_features, weight, score, rank`` for every row of ``documents``.

    ``rank`` counts from 1 over the drawn documents, by falling ``score``, then ``doc_id``; it is null for
    the others. Of all documents with at least ``least_words`` words, ``percent`` hundredths are drawn.
    ``target`` needs only a column ``text``.

    Null and empty texts have no features and weight 0. Documents without an id share one draw of
    noise and come last among equals; repeated rows are ranked one after the other. With an empty target all
    gains come from the documents' own counts. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_run_dir(spark, "resampling")
    found = bucket_features(documents, f"{work}/documents", longest, buckets)
    aims = bucket_features(target.select(F.lit(0).alias("doc_id"), "text"), f"{work}/target", longest, buckets)
    gains = bucket_gains(_histogram(found, buckets), _histogram(aims, buckets))
    schema = "doc_id long, text_key long, n_words long, n_features long, weight long"
    scored = found.mapInArrow(_weights(gains), schema).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored.write.parquet(f"{work}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{work}/scored")
    able = F.col("n_words") >= least_words
    drawn = percent * scored.filter(able).count() // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("text_key").asc()]
    placed = ranked(scored.filter(able), order, f"{work}/ranked").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))
