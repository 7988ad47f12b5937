"""Target sampling and lexical search against row-at-a-time versions; the toxicity model on held-out texts.

All texts and insults here are made up for these tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from devicelake.llm.lexical_search import search
from devicelake.llm.target_sampling import features, resampled, words_with_offsets
from devicelake.llm.toxicity import DECAY, WordKernel, fitted, toxicity, toxicity_model

SCHEMA = "doc_id long, text string, words string, score long, rank int, item_id string, n long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def low(text):
    return (text or "").encode().lower().decode()


def made_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÉéß日K7", k=rng.randint(1, 5))) for _ in range(150)]
    texts = ["".join(w + rng.choice([" ", "\n", ", ", "-", "\x00", " _ "]) for w in rng.choices(words, k=rng.randint(0, 90))) for _ in range(150)]
    return [*texts, texts[0], texts[0], None, "", " \t", "...", "a", " ".join(rng.choices(words, k=40_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "w", 1, 1, "i", 1) for k, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(f"q{k}", t, 1) for k, t in enumerate([*made_texts()[20:50], None, "", "unseen", "a a a", "A"])]
    return spark.createDataFrame([*rows, rows[0]], "item_id string, text string, doc_id int")


def expected_draw(texts, target, longest, percent, least_words):
    def runs(text):
        words = WORD.findall(low(text))
        return [" ".join(words[a : a + k]) for k in range(1, longest + 1) for a in range(len(words) - k + 1)], len(words)

    def bucket(x):
        return zlib.crc32(x.encode()) % 10_000

    found = {k: runs(t) for k, t in enumerate(texts)}
    s = Counter(bucket(x) for xs, _ in found.values() for x in xs)
    t = Counter(bucket(x) for text in target for x in runs(text)[0])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    out = {}
    for k, (xs, n) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, xs))
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [n, len(xs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k in out if out[k][0] >= least_words), key=lambda k: (-out[k][3], k))
    for place, k in enumerate(able[: percent * len(able) // 100], 1):
        out[k][4] = place
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_documents_drawn_like_a_target(docs, items, longest):
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in resampled(docs, items, percent=30, longest=longest).collect()}
    target = [r.text for r in items.collect()]
    assert got == expected_draw(made_texts(), target, longest, 30, 20)


def test_words_of_long_texts_keep_their_offsets():
    text = "Ab, é9 " * 400_000 + "x" * 3_000_000 + " End"
    found = list(words_with_offsets(text))
    assert [w for w, _, _ in found] == WORD.findall(low(text))
    assert all(low(text[a:b]) == w for w, a, b in found[-5:])
    assert list(features("One two  THREE", 2)) == ["one", "two", "one two", "three", "two three"]


def expected_search(texts, queries, top):
    counts = {k: c for k, t in enumerate(texts) if (c := Counter(TERM.findall(low(t))))}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    out = {}
    for item, text in queries:
        scores = defaultdict(int)
        for k, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            for t in set(TERM.findall(low(text))) & set(c):
                scores[k] += weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        for rank, (k, score) in enumerate(sorted(((k, s) for k, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:top], 1):
            out[item, rank] = (k, score)
    return out


@pytest.mark.parametrize("top", [1, 10, 500])
def test_search_finds_the_best_documents(docs, items, top):
    found = search(docs, items, top).collect()
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found}
    assert len(got) == len(found)
    assert got == expected_search(made_texts(), [(r.item_id, r.text) for r in items.collect()], top)


def test_search_in_several_blocks_and_narrow_tiles(docs, items, monkeypatch):
    whole = sorted(map(tuple, search(docs, items, 7).collect()))
    monkeypatch.setattr("devicelake.llm.lexical_search.BLOCK_ITEMS", 9)
    assert sorted(map(tuple, search(docs, items, 7).collect())) == whole


def test_word_kernel_counts_weighted_common_subsequences():
    def vector(word):
        out = Counter()
        for i, j, k in combinations(range(len(word)), 3):
            out[word[i] + word[j] + word[k]] += DECAY ** (k - i)
        scale = math.sqrt(sum(DECAY ** (2 * (k - i)) for i, _, k in combinations(range(len(word)), 3)))
        return {s: w / scale for s, w in out.items()}

    marks, words = ["blorp", "zannot", "aaab"], ["blorp", "blo-rp", "xblorpy", "ab", "", "zano", "aabab", "éßé日本"]
    expected = [[sum(vector(w)[s] * vector(m).get(s, 0) for s in vector(w)) ** 4 if len(w) > 2 else 0 for m in marks] for w in words]
    assert np.allclose(WordKernel(marks)(words), expected, atol=1e-5)


def toxic_texts(count, seed):
    """Sentences of made-up words; every other text has one made-up insult, sometimes spelt with a gap."""
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ri", "so", "lu", "ken", "mar", "dis", "pel", "om"]

    def sentence():
        return [rng.choice(syllables) + rng.choice(syllables) for _ in range(8)]

    rows = []
    for k in range(count):
        lines = [sentence() for _ in range(rng.randint(1, 6))]
        if k % 2:
            insult = rng.choice(["blorvig", "zwunkat", "grimfoz"])
            rng.choice(lines)[rng.randrange(8)] = rng.choice([insult, insult + "s", insult[:3] + "-" + insult[3:], insult.upper() + "!!"])
        rows.append((k, ". ".join(" ".join(x) for x in lines) + ".", k % 2))
    return rows


def test_toxicity_of_texts_it_was_not_trained_on(spark):
    rows = toxic_texts(400, 1)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = toxic_texts(300, 2)
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "..."), (1004, "tane " * 50_000), (1005, "x" * 100_000), (None, "rilu omta"), (1006, "you b l o r v i g"), (1006, "you b l o r v i g")]
    docs = spark.createDataFrame([r[:2] for r in new] + odd, "doc_id long, text string").selectExpr("*", "1 as score", "2 as text_key")
    got = toxicity(docs, model).collect()
    score = {r.doc_id: r.score for r in got}
    assert len(got) == len(new) + len(odd) and all(0 <= r.score <= 1 for r in got)
    right = sum((score[k] >= 0.5) == (toxic == 1) for k, _, toxic in new)
    assert right >= 0.97 * len(new)
    assert all(score[k] < 0.5 for k in (None, *range(1000, 1006))) and score[1006] >= 0.5
    assert toxicity(docs.limit(0), model).count() == 0


def test_toxicity_without_both_kinds_of_label():
    assert fitted([], []).share == 0 and fitted(["a b c", None], [1, 1]).share == 1
    assert fitted(["", None, " "], [1, 0, 0]).kernel is None


def test_odd_rows_of_sampling_and_search(spark, docs, items):
    odd = spark.createDataFrame([(None, "the a b"), (None, "the a b"), (5, "the a b"), (5, "the a b"), (5, None)], "doc_id long, text string")
    drawn = resampled(odd, items, percent=100, least_words=3).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3, 4]
    found = search(odd, spark.createDataFrame([(None, "a"), ("x", "a"), ("x", "b")], "item_id string, text string")).collect()
    assert Counter((r.item_id, r.text_key) for r in found).most_common()[-1][1] == 4
    assert [r.doc_id for r in found if r.item_id is None] == [5, 5, None, None]
    for empty in (resampled(docs.limit(0), items), search(docs.limit(0), items), search(docs, items.limit(0))):
        assert empty.count() == 0
    assert resampled(docs, items.limit(0)).count() == docs.count()


def test_training_sample_joins_no_texts_with_labels(spark, monkeypatch):
    frame, joined = type(spark.range(1)), []
    join = frame.join

    def watched(left, right, *how):
        joined.append((left.columns, right.columns))
        return join(left, right, *how)

    monkeypatch.setattr(frame, "join", watched)
    # Made-up texts and labels, with a repeated row.
    rows = [(k // 2 * 2 if k < 4 else k, "you idiot" if k % 4 < 2 else "a quiet day", int(k % 4 < 2)) for k in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert joined and not [left for left, right in joined if "toxic" in right and "text" in left]
