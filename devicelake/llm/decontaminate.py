"""Benchmark passages in training documents, found through a positional inverted index.

The index holds a posting (term, document, position) for every occurrence of a benchmark
word in the training texts. A benchmark window is looked up by its rarest words: their
posting lists, each shifted by the word's place in the item, are intersected, and what is
left are places where the item may be aligned with the document. Every alignment is then
checked word by word. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.tables import attach, computed, text_key
from devicelake.session import new_run_dir

# ASCII characters that are neither digits nor small letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Tables made from the benchmark are broadcast if its texts together have at most so many bytes.
BROADCAST_BYTES = 16 << 20
# A proximity match looks up so many words of an item, if it has them; longer items more.
NEAR_TERMS = 5


def word_list(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    low = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(low, SEPARATORS), "")


def build_index(texts: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """Postings ``term, doc_id, text_key, pos`` of the given ``terms`` in ``texts``, stored in ``folder``."""
    words = texts.select("doc_id", "text_key", F.posexplode(word_list(F.col("text"))).alias("pos", "term"))
    words.join(terms, "term").select("term", "doc_id", "text_key", "pos").write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def rarest_terms(items: DataFrame, postings: DataFrame, window: int, lookups: int) -> DataFrame:
    """``item, place, term, exact, near``: the words to look up, those with the fewest postings.

    ``exact`` marks ``lookups`` words for every window of an item; windows with a word that no
    document has are left out. ``near`` marks as many words for each ``window`` words of the whole
    item, ``NEAR_TERMS`` at least, among those that documents have."""
    found = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    counted = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("place", "term")).join(found, "term", "left")
    rows = counted.groupBy("item", "n").agg(F.array_sort(F.collect_list(F.struct("place", "term", "df"))).alias("words"))
    rows = computed(rows.select("item", "n", F.col("words").alias("all")), words=F.col("all"), w=F.least(F.lit(window), "n"))
    windows = rows.select("item", F.explode(F.transform(F.sequence(F.lit(0), F.col("n") - F.col("w")),
                                                        lambda s: F.slice("words", s + 1, F.col("w")))).alias("in"))
    windows = windows.filter(~F.exists("in", lambda x: x["df"].isNull()))
    first = F.slice(F.array_sort(F.transform("in", lambda x: F.struct(x["df"], x["place"], x["term"]))), 1, lookups)
    exact = windows.select("item", F.explode(first).alias("t"), F.lit(True).alias("exact"), F.lit(False).alias("near"))
    known = F.array_sort(F.transform(F.filter("words", lambda x: x["df"].isNotNull()), lambda x: F.struct(x["df"], x["place"], x["term"])))
    wanted = F.greatest(F.lit(NEAR_TERMS), F.ceil(F.col("n") * lookups / window).cast("int"))
    near = rows.select("item", F.explode(F.slice(known, F.lit(1), wanted)).alias("t"), F.lit(False).alias("exact"), F.lit(True).alias("near"))
    return exact.unionByName(near).groupBy("item", "t.place", "t.term").agg(F.max("exact").alias("exact"), F.max("near").alias("near"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, lookups: int = 2,
                  slack: int = 8, near_share: float = 0.6) -> DataFrame:
    """One row for each row of ``documents`` (``doc_id``, ``text``) with what it holds of ``benchmark`` (``item_id``, ``text``).

    * ``doc_id`` and ``text_key``, a hash of the text;
    * ``n_words``; ``n_hit``: words inside an occurrence of a window, that is ``window``
      consecutive words of an item (all words of a shorter item);
    * ``item_ids``: sorted ids, as text, of the items with occurring windows;
    * ``near_item_ids``: items of which at least ``near_share`` of the rarest words, three at least, stand
      close to their places, give or take ``slack`` words (proximity matches), and those of ``item_ids``.
      Of items with less than five words, ``near_share`` of all words is enough.

    A null or empty text has no words. A benchmark item without an id counts under the id
    ``''``. Repeated rows are reported one by one; other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_run_dir(spark, "decontaminate")
    texts = documents.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), word_list(F.col("text")).alias("words"))
    items = items.filter(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words"))
    n_bytes = benchmark.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0

    def small(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if n_bytes <= BROADCAST_BYTES else rows

    terms = items.select(F.explode("words").alias("term")).distinct()
    postings = build_index(texts, small(terms), f"{work}/postings")

    rare = rarest_terms(items, postings, window, lookups).checkpoint()
    hits = postings.join(small(rare), "term").select(
        "item", "doc_id", "text_key", "place", "exact", "near", (F.col("pos") - F.col("place")).alias("shift"))
    # A single pass gathers, per item and stretch of the document, which words stand at which shift.
    stretch = F.explode(F.array(F.floor(F.col("shift") / (2 * slack)) * 2, F.floor((F.col("shift") + slack) / (2 * slack)) * 2 + 1))
    aligned = hits.groupBy("item", "doc_id", "text_key", "shift").agg(
        F.collect_set(F.when(F.col("exact"), F.col("place"))).alias("places"), F.collect_set(F.when(F.col("near"), F.col("place"))).alias("near_places"))
    sizes = items.select("item", "item_id", "words", F.least(F.lit(window), F.size("words")).alias("w"))
    exact = aligned.join(small(sizes.select("item", "w")), "item").filter(F.size("places") >= F.least(F.lit(lookups), "w"))
    # An item's words are held once for each document, however often it may be aligned there.
    exact = exact.groupBy("doc_id", "text_key", "item").agg(F.collect_list("shift").alias("shifts")).join(small(sizes), "item")
    exact = exact.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("shifts", "item_id", "words", "w")).alias("aligned"))
    wanted = rare.filter("near").groupBy("item").agg(F.count(F.lit(1)).alias("looked_up")).join(items.select("item", "item_id", F.size("words").alias("n")), "item")
    least = F.greatest(F.ceil(F.col("looked_up") * near_share), F.least(F.lit(3), F.ceil(F.col("n") * near_share)))
    near = aligned.filter(F.size("near_places") > 0).select("item", "doc_id", "text_key", "near_places", stretch.alias("cell")).groupBy("item", "doc_id", "text_key", "cell").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("near_places")))).alias("found"))
    near = near.join(small(wanted.select("item", "item_id", least.alias("least"))), "item").filter("found >= least")
    near = near.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("near_item_ids"))

    found = attach(attach(texts, exact, ["doc_id", "text_key"]), near, ["doc_id", "text_key"])
    found = computed(found, words=word_list(F.col("text"))).drop("text")

    def occurrences_at(a: Column, shift: Column) -> Column:
        """Positions of the document's words inside windows of the item at one alignment."""
        starts = F.filter(
            F.sequence(F.greatest(F.lit(0), -shift), F.size(a["words"]) - a["w"]),
            lambda s: F.slice("words", shift + s + 1, a["w"]) == F.slice(a["words"], s + 1, a["w"]),
        )
        inside = (shift + F.size(a["words"]) > 0) & (-shift <= F.size(a["words"]) - a["w"])
        starts = F.when(inside, starts).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(starts, lambda s: F.sequence(shift + s, shift + s + a["w"] - 1)))

    def occurrences(a: Column) -> Column:
        at = F.flatten(F.transform(a["shifts"], lambda shift: occurrences_at(a, shift)))
        return F.struct(a["item_id"].alias("item_id"), at.alias("at"))

    spans = F.filter(F.transform("aligned", occurrences), lambda x: F.size(x["at"]) > 0)
    found = computed(found, n_words=F.size("words").cast("long"), spans=F.when(F.col("aligned").isNotNull(), spans))
    none = F.array().cast("array<string>")
    item_ids = F.coalesce(F.array_sort(F.array_distinct(F.transform("spans", lambda x: x["item_id"]))), none)
    return found.select(
        "doc_id", "text_key", "n_words",
        F.coalesce(F.size(F.array_distinct(F.flatten(F.transform("spans", lambda x: x["at"])))).cast("long"), F.lit(0)).alias("n_hit"),
        item_ids.alias("item_ids"), F.array_sort(F.array_union(F.coalesce("near_item_ids", none), item_ids)).alias("near_item_ids"),
    ).withColumn("n_hit", F.greatest("n_hit", F.lit(0)))
