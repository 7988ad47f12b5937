"""Secrets in texts, found through a trigram index.

From each rule's pattern a Boolean query over trigrams is derived: the pattern can only
match a text that holds all trigrams of at least one alternative. The index has a posting
for every document and every trigram that some rule asks for; intersecting the postings
gives each rule its candidates, and only these are searched with the pattern. A rule
without mandatory trigrams searches every text. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.tables import attach
from devicelake.session import new_run_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (leftmost, not overlapping) whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
MOST_ALTERNATIVES = 64


def _finite(code, arg) -> set[str] | None:
    """All strings, in lower case, that one pattern element can match, if they are few."""
    if code is op.LITERAL:
        return {chr(arg).lower()}
    if code is op.IN and len(arg) <= 8 and all(c is op.LITERAL for c, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if code is op.SUBPATTERN:
        return _product(arg[-1])
    if code is op.BRANCH:
        parts = [_product(p) for p in arg[1]]
        return None if None in parts else set().union(*parts)
    if code is op.MAX_REPEAT and arg[1] == 1:
        inner = _product(arg[2])
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return None


def _product(elements) -> set[str] | None:
    out = {""}
    for code, arg in elements:
        more = _finite(code, arg)
        if more is None or len(out) * len(more) > MOST_ALTERNATIVES:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which a matching text fulfils one: sets of trigrams, in lower case,
    that it holds all of. Empty if the pattern has no mandatory trigrams."""
    runs, run = [], {""}
    for code, arg in pattern_parser.parse(pattern):
        more = _finite(code, arg)
        if more is None or len(run) * len(more) > MOST_ALTERNATIVES:
            runs.append(run)
            run = more or {""}
        else:
            run = {a + b for a in run for b in more}
    best = max([*runs, run], key=lambda r: min(map(len, r)))
    if min(map(len, best)) < 3:
        return []
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind), in code points, of a rule's matches. Starts are the
    summed lengths of the matches and of the pieces between them."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    rows = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), whole.alias("whole"), held.alias("held"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(x["held"]) >= rule.least, F.array_append(acc["found"], span)).otherwise(acc["found"])
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found"))

    scan = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda acc: acc["found"])
    return F.when(text.rlike(rule.pattern), scan).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``documents`` (``doc_id``, ``text``).

    ``spans`` lists matches as (start, rank, end, kind), ordered by start and then by the
    place of their rule; positions count code points and ends are exclusive. A null text is
    an empty one. Repeated rows are searched one by one; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    clauses = [(kind, n, gram, len(grams)) for kind, query in queries.items() for n, grams in enumerate(query) for gram in sorted(grams)]
    if clauses:
        grams = F.array(*[F.lit(g) for g in sorted({c[2] for c in clauses})])
        low = texts.select("doc_id", "text_key", F.lower("text").alias("low"))
        folder = new_run_dir(spark, "trigrams")
        low.select("doc_id", "text_key", F.explode(F.filter(grams, lambda g: F.contains("low", g))).alias("gram")).write.parquet(folder)
        asked = spark.range(1).select(F.inline(F.array(*[
            F.struct(*[F.lit(v).alias(n) for n, v in zip(("kind", "clause", "gram", "size"), c, strict=True)]) for c in clauses])))
        held = spark.read.parquet(folder).distinct().join(F.broadcast(asked), "gram")
        held = held.groupBy("doc_id", "text_key", "kind", "clause", "size").count().filter("count = size")
        held = held.groupBy("doc_id", "text_key").agg(F.collect_set("kind").alias("kinds"))
        texts = attach(texts, held, ["doc_id", "text_key"])
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, order)
        if queries[rule.kind]:
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    return texts.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
