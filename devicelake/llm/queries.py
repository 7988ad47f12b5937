"""The operators applied to the tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.llm.decontaminate import contamination
from devicelake.llm.lexical_search import search
from devicelake.llm.line_dedup import without_repeated_lines
from devicelake.llm.mixing import mixing_rates
from devicelake.llm.near_dedup import near_duplicates
from devicelake.llm.pseudonyms import pseudonymise
from devicelake.llm.quality_rules import judged
from devicelake.llm.secret_scan import BASE_RULES, find_secrets
from devicelake.llm.target_sampling import resampled
from devicelake.llm.token_records import record_digests, write_records
from devicelake.llm.toxicity import toxicity, toxicity_model
from devicelake.llm.warc import normalise, read_pages, with_revisits, write_archives
from devicelake.session import new_run_dir
from devicelake.sources.tables import table_path

# Shares of words that good, poor and toxic documents should have in the mix.
DOMAIN_WEIGHTS = {"good": 0.95, "poor": 0.03, "toxic": 0.02}
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by two-word shingles, one row per document."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2).drop("text_key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    found = find_secrets(table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count_of(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[count_of(r.kind) for r in BASE_RULES],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    found = judged(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept")


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, domain``: toxic documents, poor ones and the rest, from quality labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its domain probabilities and the rate at which it enters the mix."""
    return mixing_rates(table(spark, folder, "documents"), domain_labels(table(spark, folder, "labels")), DOMAIN_WEIGHTS).drop("text_key")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier line repeats, up to one word."""
    return without_repeated_lines(table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced under a new key, which is then forgotten."""
    return pseudonymise(table(spark, folder, "documents"), secrets.token_bytes(32))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into binary token records, and digests read back from them."""
    return record_digests(write_records(table(spark, folder, "documents"), tokenizer_file(), new_run_dir(spark, "tokens"), END_ID))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages exported to archives, normalised to a member for each record, and read back."""
    work = new_run_dir(spark, "archives")
    whole = write_archives(with_revisits(table(spark, folder, "pages")), work)
    return read_pages(normalise(whole, work))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, by a model that never saw the labels of a fifth of them."""
    documents, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity_model(documents, table(spark, folder, "labels").filter(~held_out))
    return toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like those of the benchmark."""
    found = resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select("item_id", "rank", "doc_id", "score")
