"""Repeated lines removed across documents, exact ones and those one word apart.

Exact repeats are found by a hash of the line's words, whatever its length. Two longer lines are alike if one word inserted, deleted or replaced turns one into the other.
Instead of comparing pairs, every line emits its *deletion neighbourhood*: hashes of all its
versions with one word left out. Lines alike share such a hash:

* after a replacement, both without the word at that same place;
* after an insertion, the longer line without its extra word and the shorter line whole.

For each hash only the earliest line counts, so no pairs of a group are formed. A line that
lacks a possible partner emits nothing: alike lines agree on the half that the edit leaves
alone, and lines are first joined on their halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.tables import DOCUMENT, attach, computed, ranked, text_key
from devicelake.llm.words import mixed, text_slices, word_hashes
from devicelake.session import new_run_dir, ship_package

LINE = ["hash", "check"]
POSITION = [*DOCUMENT, "line"]
VARIANTS = "place long, key long, side byte"
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def line_words(line: Column) -> Column:
    """Words of a line, split at ASCII white space, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(line, ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+"), "")


def _halves() -> Column:
    """Keys that a line shares with any line one word apart: for its own length and for the
    next smaller, the first half, and the second half counted from the end."""
    keys = []
    for less in (0, 1):
        n = F.size("words") - less
        half = F.floor(n / 2).cast("int")
        keys += [F.xxhash64(n, F.lit("first"), F.slice("words", F.lit(1), half)),
                 F.xxhash64(n, F.lit("second"), F.slice("words", half + 1 + less, n - half))]
    return F.array(*keys)


def _sums(words: np.ndarray) -> np.ndarray:
    """Running hashes: entry k covers the first k words, each tied to its place."""
    places = np.arange(1, len(words) + 1, dtype=np.uint64) * _PLACE
    return np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mixed(words ^ places), dtype=np.uint64)))


def neighbourhood(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and sides of a line's versions without one word, and of the line itself. Side 0:
    tied to the place of the missing word, met by replacements; 1: not tied; 2: the whole line."""
    n = len(words)
    ahead, moved = _sums(words), _sums(words[1:])  # words after the gap move one place forward
    without = ahead[:n] + (moved[n - 1] - moved[:n])
    gap = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    keys = np.concatenate((mixed(without + gap), mixed(without), mixed(ahead[n:])))
    return keys.view(np.int64), np.repeat(np.array([0, 1, 2], dtype=np.int8), [n, n, 1])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, raw, starts in text_slices(batch.column(1)):
            words, first = word_hashes(raw, starts)
            made = [neighbourhood(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            rows = np.repeat(np.arange(row, row + len(made)), [len(k) for k, _ in made])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.concatenate([k for k, _ in made])), pa.array(np.concatenate([s for _, s in made]))],
                names=["place", "key", "side"])


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether at most one word inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=LINE).filter(pa.array([one_word_apart(a, b) for a, b in pairs], pa.bool_()))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("string").alias("text"))


def _with_copies_numbered(texts: DataFrame) -> DataFrame:
    """``texts`` with ``copy``, which numbers the rows that have both id and text in common from 0."""
    copied = texts.groupBy(*DOCUMENT).agg(F.count(F.lit(1)).cast("int").alias("_n")).filter("_n > 1").checkpoint()
    if copied.isEmpty():
        return texts.withColumn("copy", F.lit(0))
    counted = attach(texts, copied, DOCUMENT)
    again = counted.filter("_n is not null").dropDuplicates(DOCUMENT).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    return counted.filter("_n is null").withColumn("copy", F.lit(0)).unionByName(again).drop("_n")


def repeated_lines(documents: DataFrame, least_words: int = 8) -> DataFrame:
    """``doc_id, text_key, repeats``: numbers (from 0) of lines that repeat one that comes earlier
    by ``doc_id``, ``text_key`` and number. Lines without words repeat nothing, and only lines with at least
    ``least_words`` words also repeat those one word apart."""
    spark = documents.sparkSession
    ship_package(spark)
    work = new_run_dir(spark, "lines")
    texts = _keyed(documents)

    lines = texts.select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "value"))
    lines = computed(lines, words=line_words(F.col("value"))).filter(F.size("words") > 0)
    lines.select(*POSITION, F.xxhash64("words").alias("hash"), F.xxhash64(F.lit(1), "words").alias("check"),
                 F.when(F.size("words") >= least_words, _halves()).alias("halves")).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    lines.groupBy(*LINE).agg(F.min(F.struct(*POSITION)).alias("first")).select(*LINE, "first.*").write.parquet(f"{work}/first")
    first = spark.read.parquet(f"{work}/first")

    # Lines that share a half with another line, each with its words at its first place.
    halves = lines.filter("halves is not null").select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("_a"), F.max("hash").alias("_b")).filter("_a < _b").select("half")
    wanted = halves.join(shared, "half", "left_semi").select("hash").distinct()
    wanted = first.join(wanted, "hash", "left_semi")
    by_doc = wanted.groupBy(*DOCUMENT).agg(F.collect_list(F.struct(*LINE, "line")).alias("wanted"))
    held = attach(texts, by_doc, DOCUMENT).filter("wanted is not null")
    held = computed(held, parts=F.split("text", "\n")).select(*DOCUMENT, F.explode(
        F.transform("wanted", lambda x: F.struct(x["hash"].alias("hash"), x["check"].alias("check"), x["line"].alias("line"),
                                                 F.get("parts", x["line"]).alias("value")))).alias("x"))
    held = held.select("x.hash", "x.check", *DOCUMENT, "x.line", "x.value").dropDuplicates(LINE)
    # From here on a line is known by its place among all of them, which also tells which comes first.
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_key").asc_nulls_first(), F.col("line").asc()]
    held = ranked(held, order, f"{work}/held").withColumnRenamed("rank", "place")

    held.select("place", "value").mapInArrow(_variants, VARIANTS).write.parquet(f"{work}/variants")
    variants = spark.read.parquet(f"{work}/variants")
    least = variants.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), *[F.min(F.when(F.col("side") == k, F.col("place"))).alias(f"_{k}") for k in range(3)])
    met = F.when(F.col("side") == 0, F.col("_0")).when(F.col("side") == 1, F.col("_2")).otherwise(F.col("_1"))
    near = variants.join(least.filter("_n > 1"), "key").withColumn("met", met).filter("met < place")
    near = near.groupBy("place").agg(F.min("met").alias("met"))
    # Only now the words themselves are compared.
    pairs = near.join(held.select("place", *LINE, F.col("value").alias("a")), "place").join(held.select(F.col("place").alias("met"), F.col("value").alias("b")), "met")
    near = pairs.select(*LINE, line_words(F.col("a")).alias("a"), line_words(F.col("b")).alias("b")) \
        .mapInArrow(_confirm, "hash long, check long").withColumn("near", F.lit(True))

    state = first.select(*LINE, F.struct(*POSITION).alias("first")).join(near, LINE, "left")
    again = lines.join(state, LINE).filter(F.col("near") | (F.struct(*POSITION) != F.col("first")))
    return again.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("line")).alias("repeats"))


def without_repeated_lines(documents: DataFrame, least_words: int = 8) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for each row of ``documents``, where ``text`` lacks
    the lines that :func:`repeated_lines` finds; the earliest of lines alike stays.

    Blank lines always stay. A null text stays null. Every row is a document of its own, also if
    its id is missing or repeated; those without one come before all others, and those with the
    same id are ordered by a hash of the text. Other columns are ignored.
    """
    found = attach(_with_copies_numbered(_keyed(documents)), repeated_lines(documents, least_words), DOCUMENT)
    # A further copy of a row repeats all of its lines.
    worded = F.filter(F.transform(F.split("text", "\n"), lambda x, k: F.when(F.size(line_words(x)) > 0, k)), lambda k: k.isNotNull())
    found = found.withColumn("repeats", F.when(F.col("copy") > 0, worded).otherwise(F.col("repeats")))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("repeats", k)), "\n")
    return found.select("doc_id", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(left).alias("text"),
                        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                        F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("n_removed"))
