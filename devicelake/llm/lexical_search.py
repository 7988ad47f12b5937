"""The best documents for every query text, by exact blocked matrix multiplication.

A document's *impact* for a term grows with the term's weight and its frequency, and falls with the
document's length. Scores of all queries for all documents are the product of a 0/1 matrix (queries by
terms) with a matrix of impacts (terms by documents). Both are cut into dense tiles of the terms
that occur in the queries, multiplied in float64. A tile has so few terms that its sums stay below
2**53, where float64 counts every integer; tiles are added up as 64-bit integers.

Queries are taken in blocks, so that neither the driver nor a task ever holds more than one block of
them. Documents are split into words once; only their counts of query terms are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.llm.tables import text_key
from devicelake.llm.words import text_slices, word_hashes
from devicelake.session import new_run_dir, ship_package

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

BLOCK_ITEMS = 512
TILE_TERMS, TILE_DOCUMENTS = 2048, 1024
SCALE = 1_000_000_000
COUNTS = "id long, text_key long, n long, terms array<long>, times array<long>"
_NONE = np.iinfo(np.int64).max


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text, as hashes, with their counts."""
    for batch in batches:
        row = 0
        for _, raw, starts in text_slices(batch.column(2)):
            words, first = word_hashes(raw, starts, BETWEEN)
            found = [np.unique(words[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
            part = batch.slice(row, len(found))
            ends = pa.array(np.concatenate([[0], np.cumsum([len(t) for t, _ in found])]).astype(np.int32))
            terms = np.concatenate([t for t, _ in found]).view(np.int64)
            times = np.concatenate([c for _, c in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, pa.array(terms)),
                 pa.ListArray.from_arrays(ends, pa.array(times))], names=["id", "text_key", "n", "terms", "times"])
            row += len(found)


def _counted(rows: DataFrame, key: str) -> DataFrame:
    texts = rows.select(F.col(key).alias("id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_term_counts, COUNTS)


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, documents: int, terms: int, slope: int) -> np.ndarray:
    """Integer impacts of terms, elementwise; the parts are 64-bit integers, and division rounds down."""
    spread = 100 - slope + slope * length * documents // terms
    return weight * (SCALE * times // (1000 * times + 8 * spread))


def best(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest positive scores; of equal ones, those of the least ids."""
    able = np.flatnonzero(scores > 0)
    if len(able) > top:
        least = np.partition(scores[able], len(able) - top)[len(able) - top]
        able = able[scores[able] >= least]
    return able[np.lexsort((ids[able], -scores[able]))][:top]


def _search(items: list[list[int]], weights: dict[int, int], documents: int, terms: int, slope: int, top: int):
    """Searches a task's documents for one block of queries, given as lists of term hashes."""
    vocabulary = np.array(sorted(weights), dtype=np.int64)
    weight = np.array([weights[t] for t in vocabulary.tolist()], dtype=np.int64)
    heaviest = int(weight.max(initial=1)) * (SCALE // 1000)
    width = max(1, min(TILE_TERMS, 2**53 // heaviest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for a in range(0, len(vocabulary), width):
            tile = np.zeros((len(items), min(width, len(vocabulary) - a)))
            for k, own in enumerate(items):
                at = np.searchsorted(vocabulary, np.array(own, dtype=np.int64)) - a
                tile[k, at[(at >= 0) & (at < tile.shape[1])]] = 1
            asked.append(tile)
        kept = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in items]
        for part in (b.slice(a, TILE_DOCUMENTS) for b in batches for a in range(0, b.num_rows, TILE_DOCUMENTS)):
            ids = part.column(0).fill_null(_NONE).to_numpy()
            sizes = part.column(3).value_lengths().to_numpy()
            column = np.repeat(np.arange(len(ids)), sizes)
            found, times = part.column(3).flatten().to_numpy(), part.column(4).flatten().to_numpy()
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            known = vocabulary[at] == found
            at, column, times = at[known], column[known], times[known]
            value = impacts(weight[at], times, part.column(2).to_numpy()[column], documents, terms, slope)
            scores = np.zeros((len(items), len(ids)), dtype=np.int64)
            for k, tile in enumerate(asked):
                mine = (at >= k * width) & (at < k * width + tile.shape[1])
                impact = np.zeros((tile.shape[1], len(ids)))
                impact[at[mine] - k * width, column[mine]] = value[mine]
                scores += (tile @ impact).astype(np.int64)
            for k, (old_ids, old) in enumerate(kept):
                new = best(ids, scores[k], top)
                if len(new):
                    all_ids, all_scores = np.append(old_ids, ids[new]), np.append(old, scores[k][new])
                    order = best(all_ids, all_scores, top)
                    kept[k] = all_ids[order], all_scores[order]
        found = [np.concatenate([x[c] for x in kept]) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(items)), [len(x[0]) for x in kept]).astype(np.int32)),
                                          pa.array(found[0], mask=found[0] == _NONE), pa.array(found[1])], names=["item", "doc_id", "score"])

    return run


def search(documents: DataFrame, queries: DataFrame, top: int = 10, slope: int = 90) -> DataFrame:
    """``item_id, text_key, rank, doc_id, score`` for the ``top`` documents of every query with a score
    above 0, highest first, equal scores by ascending ``doc_id``.

    ``queries`` has ``item_id`` and ``text``. Queries with the same id and text are one; those with the same id
    only, or without one, are told apart by ``text_key``. Null and empty texts have no terms: such a query finds
    nothing, and such a document is never found. Every row of ``documents`` is ranked, also repeated ones;
    those without an id come last among equals. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    work = new_run_dir(spark, "search")
    _counted(queries.withColumn("item_id", F.monotonically_increasing_id()), "item_id").select("text_key", "terms").filter("size(terms) > 0") \
        .dropDuplicates(["text_key"]).write.parquet(f"{work}/queries")
    asked = spark.read.parquet(f"{work}/queries")
    wanted = asked.select(F.explode("terms").alias("term")).distinct()
    counted = _counted(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id").filter("n > 0")
    counted.write.parquet(f"{work}/documents")
    counted = spark.read.schema(COUNTS).parquet(f"{work}/documents")
    n_documents, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    rarity = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.count(F.lit(1)) + 1))).cast("long")
    counted.select(F.explode("terms").alias("term")).join(wanted, "term", "left_semi").groupBy("term").agg(rarity.alias("weight")).write.parquet(f"{work}/weights")
    weights = spark.read.schema("term long, weight long").parquet(f"{work}/weights")

    blocks = -(-asked.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], "text_key long, doc_id long, score long")
    for block in range(blocks):
        mine = asked.filter(F.pmod(F.xxhash64("text_key"), F.lit(blocks)) == block)
        items = mine.orderBy("text_key").collect()
        known = dict(map(tuple, weights.join(mine.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi").collect()))
        if not known:
            continue
        rows = counted.mapInArrow(_search([[t for t in r.terms if t in known] for r in items], known, n_documents, n_terms, slope, top), "item int, doc_id long, score long")
        keys = F.array(*[F.lit(r.text_key) for r in items])
        rows.select(F.get(keys, F.col("item")).alias("text_key"), "doc_id", "score").write.parquet(f"{work}/found/{block}")
        found = found.unionByName(spark.read.parquet(f"{work}/found/{block}"))
    order = Window.partitionBy("text_key").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    named = queries.select("item_id", text_key(F.col("text")).alias("text_key")).distinct()
    return named.join(found, "text_key").select("item_id", "text_key", "rank", "doc_id", "score")
