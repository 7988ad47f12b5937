"""From raw documents to token records: filter, deduplicate, decontaminate, mix, encode.

Every stage takes ``(spark, docs, folder)``, with the folder's other tables at hand, and
works on all documents that the stage before it kept. Its result is written as Parquet and
read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.llm.decontaminate import contamination
from devicelake.llm.mixing import mixing_rates
from devicelake.llm.near_dedup import near_duplicates
from devicelake.llm.quality_rules import judged
from devicelake.llm.queries import DOMAIN_WEIGHTS, END_ID, domain_labels, table, tokenizer_file
from devicelake.llm.tables import text_key
from devicelake.llm.token_records import record_digests, write_records
from devicelake.session import new_run_dir

KEY = ["id", "no_id", "text_key"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, learned from the labelled ones, don't reject."""
    return judged(docs, table(spark, folder, "labels")).filter("kept").select("row.*")


def _keyed(rows: DataFrame, key: Column) -> DataFrame:
    """Every row as ``row``, beside columns that tell documents apart, also those without an id of their own."""
    return rows.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"), key.alias("text_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id. Of rows with the
    same id and text, or the same text and no id, one stays."""
    kept = _keyed(near_duplicates(docs).filter("kept"), F.col("text_key")).select(*KEY)
    return _keyed(docs, text_key(F.col("text"))).join(kept, KEY, "left_semi").dropDuplicates(KEY).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    leaks = _keyed(contamination(docs, table(spark, folder, "benchmark")).filter("n_hit > 0"), F.col("text_key")).select(*KEY)
    return _keyed(docs, text_key(F.col("text"))).join(leaks, KEY, "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their rates say: the whole part, and once more with the probability
    of the rest, drawn from a hash of id and text."""
    rates = _keyed(mixing_rates(docs, domain_labels(table(spark, folder, "labels")), DOMAIN_WEIGHTS), F.col("text_key"))
    draw = F.pmod(F.xxhash64(*KEY), F.lit(1 << 20)) / (1 << 20)
    times = rates.groupBy(*KEY).agg(F.min("row.rate").alias("rate")).select(*KEY, F.floor(F.col("rate") + draw).cast("int").alias("times"))
    found = _keyed(docs, text_key(F.col("text"))).join(times.filter("times != 1"), KEY, "left").withColumn("times", F.coalesce("times", F.lit(1)))
    return found.filter("times > 0").select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token records, with their digests as read back."""
    return record_digests(write_records(docs, tokenizer_file(), new_run_dir(spark, "corpus"), END_ID))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing", mix),
    ("token records", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns what the last one returns."""
    docs, work = table(spark, folder, "documents"), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
