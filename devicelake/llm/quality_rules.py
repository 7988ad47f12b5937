"""Quality verdicts from learned decision lists.

Statistics of labelled documents train an ordered list of rules, each a conjunction of
thresholds that marks poor documents. Sequential covering learns one rule at a time: it
*grows* by the threshold with the greatest information gain, is *pruned* from its end on
rows it has not seen, and is accepted if it is precise there; the rows it covers are then
set aside. The list becomes one ordered conditional expression that Spark evaluates beside
the statistics, all of them DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.tables import computed

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "!?;:"
# What rules may test: name and SQL expression over the statistics.
FEATURES = {
    "n_words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """``row`` (the input row as a struct) with counts over its whole ``text``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words
    in three-word windows that the text holds twice or more, ``n_dup_lines`` the lines with
    a word that equal an earlier one. A null text counts as empty.
    """
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def count_of(characters: str) -> Column:
        return F.length("text") - F.length(F.translate("text", characters, ""))

    rows = computed(rows, words=F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""),
                    lines=F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(SPACES)) != ""))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<long>"))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length("text") - count_of(SPACES), "n_symbols": count_of(SYMBOLS),
        "n_capitals": count_of(CAPITALS), "n_marks": count_of(MARKS), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    rows = computed(rows, windows=windows, **{k: c.cast("long") for k, c in counts.items()}).drop("text", "words", "lines")
    # Most texts repeat no window; only the others sort theirs.
    ordered = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = computed(rows, ordered=F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
    again = F.filter("ordered", lambda x, i: (x["w"] == F.get("ordered", i - 1)["w"]) | (x["w"] == F.get("ordered", i + 1)["w"]))
    at = F.array_sort(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return computed(rows, n_repeat_words=F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "ordered")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature > limit`` if ``above``, else ``feature <= limit``."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.limit if self.above else value <= self.limit


def _covered(rule: list[Condition], x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), dtype=bool)
    for c in rule:
        out &= x[c.feature] > c.limit if c.above else x[c.feature] <= c.limit
    return out


def _grown(x: dict[str, np.ndarray], poor: np.ndarray, most: int) -> list[Condition]:
    rule: list[Condition] = []
    held = np.ones(len(poor), dtype=bool)
    while len(rule) < most and held.any() and not poor[held].all():
        p, n = poor[held].sum(), held.sum()
        best = (0.0, None, None)
        for name, values in x.items():
            for limit in np.unique(np.quantile(values[held], np.linspace(0, 1, 65)[:-1], method="lower")):
                for above in (True, False):
                    now = held & ((values > limit) == above)
                    q, m = (now & poor).sum(), now.sum()
                    if q and m < n:
                        gain = q * (np.log2(q / m) - np.log2(p / n))
                        if gain > best[0]:
                            best = (gain, Condition(name, above, float(limit)), now)
        if best[1] is None:
            break
        rule.append(best[1])
        held = best[2]
    return rule


def learn_rules(x: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.95, least: int = 3, most_conditions: int = 4) -> list[list[Condition]]:
    """An ordered list of rules for poor rows. Two thirds of the rows grow rules, the rest
    prune them; a rule counts if on the latter it covers ``least`` poor rows and is at least
    ``precision`` precise. Learning stops at the first rule that is not."""
    grow = np.arange(len(poor)) % 3 != 0
    left = np.ones(len(poor), dtype=bool)
    rules: list[list[Condition]] = []
    while (left & grow & poor).sum() >= least:
        def part(mask: np.ndarray) -> dict[str, np.ndarray]:
            return {k: v[mask] for k, v in x.items()}

        rule = _grown(part(left & grow), poor[left & grow], most_conditions)
        test = left & ~grow

        def worth(r: list[Condition]) -> float:
            c = _covered(r, part(test))
            p, n = (c & poor[test]).sum(), (c & ~poor[test]).sum()
            return (p - n) / (p + n) if p + n else -1.0

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])
        c = _covered(rule, part(test)) if rule else np.zeros(test.sum(), dtype=bool)
        if (c & poor[test]).sum() < least or (c & poor[test]).sum() < precision * c.sum():
            break
        rules.append(rule)
        left &= ~_covered(rule, x)
    return rules


def train(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[list[Condition]]:
    """Learn rules from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 for poor); a document with several labels is
    poor if one of them says so; null labels don't count. Documents that fail the base rules
    are left out, as no rule is needed for them. Without usable labels no rule is learned.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = with_statistics(texts).filter(~base_failed()).select(
        F.col("row.doc_id"), (F.col("row.quality") == 0).alias("poor"), *[F.expr(f).cast("double").alias(k) for k, f in FEATURES.items()])
    rows = sorted(measured.collect(), key=lambda r: tuple(r))
    if not rows:
        return []
    return learn_rules({k: np.array([r[k] or 0.0 for r in rows]) for k in FEATURES}, np.array([r["poor"] for r in rows]))


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents to keep: an ordered conditional over the learned rules."""
    out = F.when(base_failed(), False)
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            test = test & c.column()
        out = out.when(test, False)
    return out.otherwise(True)


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``with_statistics`` plus ``base_failed`` and ``kept``, by rules learned from ``labels``."""
    rules = train(documents, labels)
    return with_statistics(documents).select("*", base_failed().alias("base_failed"), verdict(rules).alias("kept"))
