"""Toxic texts found by a support vector machine on a gap-weighted subsequence string kernel.

The kernel of two words adds up the character subsequences of three that they share, each
weighted down by the characters it skips. So ``id-iot`` and ``idiots`` stay close to ``idiot``, and
invented endings close to their stem. The kernel of two sentences is the sum over their words.

A few words of the labelled texts serve as Nyström landmarks: kernels with them are the features
of a word, whitened by the landmarks' own kernel matrix, and the machine is linear in them. As
only whole documents carry labels, each toxic document stands for its worst sentence, which is
chosen anew after every training. A document's score is the probability, fitted on the labelled
documents, that belongs to its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.tables import text_key
from devicelake.llm.words import located_words, text_slices
from devicelake.session import ship_package

DECAY, POWER = 0.6, 4
LANDMARKS, LANDMARK_CHARS = 48, 12
PIECE_CHARS = 16
KNOWN_WORDS = 1_000_000

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n")] = True
# Single characters set apart by spaces are read as one word.
SPACED = r"(?<=(?:^|\s)\S) (?=\S(?:\s|$))"


@cache
def _subsequences(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (3, k) of all subsequences of three in a word of ``n`` characters, and their weights,
    scaled to a sum of squares of 1, so that a long word is no closer to others than a short one."""
    places = np.array(list(combinations(range(n), 3)), dtype=np.int64).reshape(-1, 3).T
    weights = DECAY ** (places[2] - places[0]).astype(np.float64)
    return places, (weights / np.sqrt((weights**2).sum())).astype(np.float32)


class WordKernel:
    """Kernel of words with ``landmarks``: 0 without a common subsequence, about 1 for the same word,
    and raised to a power that leaves little to chance likeness."""

    def __init__(self, landmarks: Sequence[str]):
        self.alphabet = np.unique(np.array([ord(c) for w in landmarks for c in w], dtype=np.uint32))
        codes, weights, owner = [], [], []
        for k, word in enumerate(landmarks):
            places, weight = _subsequences(len(word))
            codes.append(self._codes(self._ids([word], len(word)), places)[0])
            weights.append(weight)
            owner.append(np.full(len(weight), k))
        held, row = np.unique(np.concatenate(codes), return_inverse=True)
        self.rows = np.full((len(self.alphabet) + 1) ** 3, -1, dtype=np.int32)
        self.rows[held] = np.arange(len(held))
        self.table = np.zeros((len(held), len(landmarks)), dtype=np.float32)
        np.add.at(self.table, (row, np.concatenate(owner)), np.concatenate(weights))

    def _ids(self, words: Sequence[str], n: int) -> np.ndarray:
        """Place of each character in the alphabet, or the place after its end."""
        chars = np.array(words, dtype=f"U{n}").view(np.uint32).reshape(len(words), n)
        at = np.minimum(np.searchsorted(self.alphabet, chars), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == chars, at, len(self.alphabet))

    def _codes(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        size = len(self.alphabet) + 1
        return (ids[:, places[0]] * size + ids[:, places[1]]) * size + ids[:, places[2]]

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Rows of kernel values for words of at most ``PIECE_CHARS`` characters."""
        out = np.zeros((len(words), self.table.shape[1]), dtype=np.float32)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        step = max(64, 100_000 // self.table.shape[1])
        for n in range(3, PIECE_CHARS + 1):
            alike = np.flatnonzero(lengths == n)
            places, weights = _subsequences(n)
            for a in range(0, len(alike), step):
                chosen = alike[a : a + step]
                rows = self.rows[self._codes(self._ids([words[k] for k in chosen], n), places)]
                word, which = np.nonzero(rows >= 0)
                if len(word):
                    starts = np.flatnonzero(np.diff(word, prepend=-1))
                    out[chosen[word[starts]]] = np.add.reduceat(self.table[rows[word, which]] * weights[which][:, None], starts)
        return out**POWER


@dataclass
class Sentences:
    """Sentences of a run of texts, as sets of words: ``words`` are the distinct ones, ``at`` names those
    of each sentence, and ``first_word`` and ``first_sentence`` delimit sentences and texts."""

    hashes: np.ndarray
    words: list[str]
    at: np.ndarray
    first_word: np.ndarray
    first_sentence: np.ndarray


def sentences(raw: np.ndarray, starts: np.ndarray) -> Sentences:
    """Words and sentences of UTF-8 texts. Outer punctuation is no part of a word."""
    hashes, first, places = located_words(raw, starts)
    distinct, one, at = np.unique(hashes, return_index=True, return_inverse=True)
    data, ends = raw.tobytes(), np.append(places[1:], len(raw))
    words = [data[places[k] : ends[k]].split()[0].decode("utf-8", "ignore").lower().strip("\"'`´‘’“”«»()[]{}<>.,;:!?*#$%&|-_~=+/\\") for k in one]
    opens = np.diff(np.cumsum(_ENDS[raw])[places], prepend=-1) > 0
    opens[first[:-1][first[:-1] < first[1:]]] = True
    sets = np.unique((np.cumsum(opens) - 1) * len(words) + at)
    first_sentence = np.searchsorted(np.flatnonzero(opens), first)
    return Sentences(distinct, words, sets % max(1, len(words)), np.searchsorted(sets, np.arange(opens.sum()) * len(words)), first_sentence)


@dataclass
class Model:
    """Weights of the landmarks' kernels in a word's value, the sentence bias, and the curve that
    turns a margin into a probability. Without landmarks every text gets ``share``."""

    kernel: WordKernel | None
    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    share: float

    def values(self, words: Sequence[str]) -> np.ndarray:
        """What each word adds to its sentence; a long word adds its overlapping pieces."""
        pieces, owner = [], []
        for k, w in enumerate(words):
            cut = [w] if len(w) <= PIECE_CHARS else [w[a : a + PIECE_CHARS] for a in range(0, len(w), PIECE_CHARS // 2)]
            pieces += cut
            owner += [k] * len(cut)
        found = self.kernel(pieces) @ self.weights
        return np.bincount(np.array(owner, dtype=np.int64), weights=found, minlength=len(words))

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -40, 40)))


def _per_text(values: np.ndarray, firsts: np.ndarray, empty: float) -> np.ndarray:
    """Greatest value of each text's sentences; ``empty`` for texts without words."""
    out = np.full(len(firsts) - 1, empty)
    some = firsts[:-1] < firsts[1:]
    if some.any():
        out[some] = np.maximum.reduceat(values, firsts[:-1][some])
    return out


def _landmarks(found: Sentences, toxic: np.ndarray) -> list[str]:
    """Words that tell toxic texts best, and common words of the others, none much like another."""
    text = np.searchsorted(found.first_sentence, np.searchsorted(found.first_word, np.arange(len(found.at)), side="right") - 1, side="right") - 1
    seen = np.unique(np.stack([found.at, text]), axis=1)
    counts = [np.bincount(seen[0][toxic[seen[1]] == k], minlength=len(found.words)) for k in (0, 1)]
    rates = [c / max(1, (toxic == k).sum()) for k, c in enumerate(counts)]
    both = (counts[0] + counts[1]) / len(toxic)
    telling = (rates[1] - rates[0]) / np.sqrt(both * (1 - both) + 1 / len(toxic))
    chosen: list[str] = []
    for order, upto in ((np.argsort(-telling, kind="stable"), LANDMARKS * 2 // 3), (np.argsort(-rates[0], kind="stable"), LANDMARKS)):
        tried = [found.words[k] for k in order[:400] if 3 <= len(found.words[k]) <= LANDMARK_CHARS]
        tried = chosen + [w for w in dict.fromkeys(tried) if w not in chosen]
        if not tried:
            return []
        alike = WordKernel(tried)(tried)
        taken = list(range(len(chosen)))
        for k in range(len(chosen), len(tried)):
            if len(taken) < upto and (not taken or alike[k, taken].max() < 0.5):
                taken.append(k)
        chosen = [tried[k] for k in taken]
    return chosen


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights (the last one is the bias) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, keep = np.zeros(x.shape[1]), np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        part, c = x[inside], cost[inside]
        new = np.linalg.solve(keep + (part * c[:, None]).T @ part, part.T @ (c * y[inside]))
        if np.abs(new - w).max() < 1e-9:
            break
        w = new
    return w


def fitted(texts: Sequence[str | None], toxic: Sequence[int]) -> Model:
    """A model from labelled texts. Without texts of both kinds it knows only their share."""
    labels = np.array(toxic, dtype=np.int64)
    share = float(labels.mean()) if len(labels) else 0.0
    none = Model(None, np.zeros(0), 0.0, 0.0, 0.0, share)
    if not 0 < share < 1:
        return none
    parts = pa.array(texts, pa.large_string()).fill_null("")
    raw = np.frombuffer(parts.buffers()[2] or b"", dtype=np.uint8)
    found = sentences(raw, np.frombuffer(parts.buffers()[1], dtype=np.int64)[: len(parts) + 1])
    marks = _landmarks(found, labels)
    if not marks:
        return none
    kernel = WordKernel(marks)
    values, axes = np.linalg.eigh(kernel(marks).astype(np.float64))
    whiten = axes[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    by_word = kernel([w[:PIECE_CHARS] for w in found.words]) @ whiten
    x = np.stack([np.add.reduceat(column[found.at], found.first_word) for column in by_word.T], axis=1)
    text = np.searchsorted(found.first_sentence, np.arange(len(x)), side="right") - 1
    used = np.ones(len(x), dtype=bool)
    for _ in range(4):
        y = np.where(labels[text] == 1, 1.0, -1.0)
        cost = np.where(y > 0, 1 / max(1, (used & (y > 0)).sum()), 1 / max(1, (y < 0).sum())) * len(labels)
        w = _machine(x[used], y[used], cost[used])
        margins = x @ w[:-1] + w[-1]
        worst = _per_text(margins, found.first_sentence, -np.inf)
        used = (labels[text] == 0) | (margins == worst[text])
    worst = np.maximum(worst, margins.min())
    # The curve is fitted to labels drawn in a little from 0 and 1, so that it stays finite.
    aims = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    design, curve = np.stack([worst, np.ones(len(worst))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p) + 1e-6)[:, None]).T @ design, design.T @ (aims - p))
        curve = curve + np.clip(step, -1, 1)
    return Model(kernel, whiten @ w[:-1], float(w[-1]), float(curve[0]), float(curve[1]), share)


def _scores(model: Model):
    known: dict[int, float] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, raw, starts in text_slices(batch.column(2)):
                if model.kernel is None:
                    out.append(np.full(len(starts) - 1, model.share))
                    continue
                found = sentences(raw, starts)
                keys = found.hashes.tolist()
                new = [k for k, h in enumerate(keys) if h not in known]
                fresh = dict(zip([keys[k] for k in new], model.values([found.words[k] for k in new]).tolist(), strict=True)) if new else {}
                value = np.array([fresh[h] if h in fresh else known[h] for h in keys])
                if len(known) + len(fresh) > KNOWN_WORDS:
                    known.clear()
                known.update(fresh)
                sums = np.add.reduceat(value[found.at], found.first_word) if len(found.at) else np.zeros(0)
                out.append(model.probability(_per_text(sums, found.first_sentence, 0.0) + model.bias))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(out or [np.zeros(0)]))],
                                             names=["doc_id", "text_key", "score"])

    return run


def _joined_letters(text: Column) -> Column:
    return F.regexp_replace(text.cast("string"), SPACED, "")


def toxicity_model(documents: DataFrame, labels: DataFrame, sample: int = 4000, longest: int = 10_000) -> Model:
    """A model fitted on at most ``sample`` labelled documents, half of them toxic where there are
    enough, of at most ``longest`` characters. ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null rows
    are ignored). Which documents are taken depends on a hash of id and text alone."""
    marked = labels.filter("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", "text").alias("_order")
    texts = documents.filter(F.length("text") <= longest)
    # Texts stay where they are until the sample is known: only ids and hashes meet the labels.
    narrow = texts.select("doc_id", order).join(marked, F.col("doc_id") == F.col("_id")).select("doc_id", "_order", "toxic")
    chosen = [r for k in (0, 1) for r in narrow.filter(F.col("toxic") == k).orderBy("_order", "doc_id").limit(sample // 2).collect()]
    wanted = documents.sparkSession.createDataFrame([tuple(r) for r in chosen], narrow.schema).select("doc_id", "_order").distinct()
    held = texts.select("doc_id", order, "text").join(F.broadcast(wanted), ["doc_id", "_order"]).dropDuplicates(["doc_id", "_order"])
    found = {(r.doc_id, r._order): r.text for r in held.select("doc_id", "_order", _joined_letters(F.col("text")).alias("text")).collect()}
    return fitted([found[r.doc_id, r._order] for r in chosen], [r.toxic for r in chosen])


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, text_key, score`` for every row of ``documents``: the probability that it is toxic.

    Texts of any length are read whole, a megabyte or one text at a time. Null, empty and blank
    texts get the score of a sentence without any telling word. Repeated rows get equal scores, an
    empty table gives an empty result, and other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), _joined_letters(F.col("text")).alias("text"))
    return texts.mapInArrow(_scores(model), "doc_id long, text_key long, score double")
