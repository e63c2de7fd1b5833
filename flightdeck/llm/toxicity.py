"""Score texts for toxicity with a support vector machine over character subsequences.

Words are compared by the subsequences of four characters they share. Gaps are allowed and count
less the longer they are, so an insult is still known by its stem, with letters put in between, or
spaced out. The kernel is approximated from a few landmark words (Nyström). A text is as toxic as its
worst words, so the machine can learn from labels that only cover whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flightdeck.llm.shared import documents, numbered, whole_text, without
from flightdeck.sources.files import read_parquet

_ALPHABET = 40  # padding, word start, word end, the most common characters, any other character
_WIDTH = 26  # longer words are read in overlapping windows
_DECAY = 0.5
#: Distances of the later characters from the first, with up to two characters in between.
_GAPS = [(a, b, c) for c in range(3, 6) for b in range(2, c) for a in range(1, b)]
_SPACED_OUT = re.compile(r"(?<!\S)(?:\w[ .*_-]){2,}\w(?!\w)")
_MARKS = ".,;:!?\"'()[]|"
_WORDS_KEPT = 800_000
_BLOCK = 20_000


def words_of(text: str) -> list[str]:
    """Lower-case words, and letters that stand alone in a row joined to one word more."""
    text = text.lower()
    words = text.split()
    if len(words) > 2:
        words += ["".join(filter(str.isalnum, m[0])) for m in _SPACED_OUT.finditer(text)]
    return words


@dataclass
class ToxicityModel:
    """Characters' codes, a weight per subsequence, and how word margins give a text's probability."""

    codes: dict[str, int]
    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def windows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Coded words, one row per window, and the word each window belongs to."""
        rows, owners = [], []
        other, size = _ALPHABET - 1, _WIDTH - 2
        for n, word in enumerate(words):
            word = word.strip(_MARKS) or word
            for start in range(0, max(1, len(word) - size // 2), size // 2):
                coded = [self.codes.get(c, other) for c in word[start : start + size]]
                rows.append([1, *coded, 2] + [0] * (size - len(coded)))
                owners.append(n)
        return np.array(rows, np.int32).reshape(-1, _WIDTH), np.array(owners, np.int64)

    def margins(self, words: list[str]) -> np.ndarray:
        """How far each word lies on the toxic side."""
        out = np.full(len(words), -np.inf)
        for start in range(0, len(words), _BLOCK):
            coded, owners = self.windows(words[start : start + _BLOCK])
            np.maximum.at(out, owners + start, subsequence_sums(coded, self.weights) + self.bias)
        return out

    def evidence(self, words: list[str], worst: float, toxic: set[str]) -> list[float]:
        """What decides about a text: its worst word, its toxic words and its length."""
        found = toxic.intersection(words)
        uses = sum(map(found.__contains__, words)) if found else 0
        return [worst, np.log1p(len(found)), np.log1p(uses), np.log1p(len(words)), 1.0]

    def probabilities(self, evidence: list[list[float]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.array(evidence).reshape(-1, 5) @ self.scale, -50, 50)))


def _subsequences(coded: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """The numbers of all subsequences at each gap pattern, with the pattern's weight."""
    wide = coded.astype(np.int32)
    for a, b, c in _GAPS:
        keys = wide[:, :-c]
        for later in (wide[:, a : a - c], wide[:, b : b - c], wide[:, c:]):
            keys = keys * _ALPHABET + later
        yield np.where(wide[:, c:] > 0, keys, 0), _DECAY ** (c - 3)


def _norms(coded: np.ndarray) -> np.ndarray:
    """The length of a word's vector if no subsequence repeats; it depends on the word's length only."""
    size = (coded > 0).sum(1)
    return np.sqrt(sum(np.maximum(size - c, 0) * _DECAY ** (2 * c - 6) for _, _, c in _GAPS) + 1e-9)


def subsequence_sums(coded: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Add up the weights of every coded word's subsequences, relative to the word's length."""
    total = np.zeros(len(coded))
    for keys, decay in _subsequences(coded):
        total += decay * weights[keys].sum(1)
    return total / _norms(coded)


def _sums(coded: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``subsequence_sums`` of very many words, block by block."""
    return np.concatenate([subsequence_sums(coded[n : n + _BLOCK], weights) for n in range(0, len(coded), _BLOCK)])


def _add_vector(weights: np.ndarray, coded: np.ndarray, factor: float) -> None:
    """Add a word's subsequence vector, times ``factor``, to ``weights``."""
    factor = factor / _norms(coded)[0]
    for keys, decay in _subsequences(coded):
        np.add.at(weights, keys[0], factor * decay)
    weights[0] = 0


def _newton(x: np.ndarray, slope: Callable, ridge: float, steps: int = 30) -> np.ndarray:
    """Minimise a convex loss of ``x @ w`` plus a ridge; slope gives its first and second derivative."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        first, second = slope(x @ w)
        step = np.linalg.solve((x.T * second) @ x + ridge * np.eye(len(w)), x.T @ first + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _landmarks(windows: Counter, count: int) -> list[int]:
    """Half of them the most used windows, the others an even choice of the rest."""
    ranked = sorted(windows, key=lambda w: (-windows[w], w))
    rest = ranked[count // 2 :]
    return ranked[: count // 2] + rest[:: max(1, -(-len(rest) // (count - count // 2)))]


def _fit_windows(model: ToxicityModel, coded: np.ndarray, toxic: Counter, clean: Counter, landmarks: int) -> None:
    """Train the support vector machine (squared hinge) on Nyström features of chosen windows.

    The counters tell for how many texts of either label each row of ``coded`` stands.
    """
    basis = coded[_landmarks(toxic, landmarks // 2) + _landmarks(clean, landmarks // 2)]
    both = np.concatenate([basis, coded[[*toxic, *clean]]])
    subsequences, norms, one = list(_subsequences(both)), _norms(both), np.zeros_like(model.weights)
    kernel = np.empty((len(both), len(basis)))
    for n in range(len(basis)):
        _add_vector(one, basis[n : n + 1], 1.0)
        kernel[:, n] = sum(decay * one[keys].sum(1) for keys, decay in subsequences) / norms
        one[np.concatenate([keys[n] for keys, _ in subsequences])] = 0
    values, axes = np.linalg.eigh(kernel[: len(basis)])
    root = axes / np.sqrt(np.maximum(values, 1e-3)) @ axes.T
    x = np.hstack([kernel[len(basis) :] @ root, np.ones((len(toxic) + len(clean), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.concatenate([200 * np.sqrt(c) / np.sqrt(c).sum() for c in (np.array([*side.values()], float) for side in (toxic, clean))])

    def slope(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = np.maximum(0, 1 - y * margin)
        return -2 * cost * y * short, 2 * cost * (short > 0)

    w = _newton(x, slope, 1.0)
    model.weights[:], model.bias = 0, float(w[-1])
    for n, factor in enumerate(root @ w[:-1]):
        _add_vector(model.weights, basis[n : n + 1], factor)


def _mean_difference(coded: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Weights that tell the average toxic text from the average clean one, in units of chance.

    ``uses`` has the share of clean and of toxic texts that use each row of ``coded``.
    """
    apart, spread = np.zeros(_ALPHABET**4), np.full(_ALPHABET**4, 1e-4)
    for start in range(0, len(coded), _BLOCK):
        block, (clean, toxic) = coded[start : start + _BLOCK], uses[:, start : start + _BLOCK]
        for keys, decay in _subsequences(block):
            for total, share in ((apart, toxic - clean), (spread, toxic + clean)):
                total += np.bincount(keys.ravel(), np.repeat(decay * share, keys.shape[1]), len(total))
    apart[0] = 0
    return apart / np.sqrt(spread)


def train(rows: list[tuple[str, int]], toxic_share: float | None = None, landmarks: int = 128, rounds: int = 4) -> ToxicityModel:
    """Learn from (text, label) pairs, label 1 for toxic.

    ``toxic_share`` is the share of toxic texts to expect, if it is not that of ``rows``.

    A label covers a whole text, and a text is as toxic as its worst word. So every toxic text should have
    one word on the toxic side, and every clean text none. The difference between average toxic and clean
    texts points out each text's first worst word. Every round then trains the machine on the worst words
    and finds them anew among all words of all texts; those of clean texts are kept as counter-examples.
    With fewer than two texts of either label every text gets the share of toxic ones as its score.
    """
    labels = np.array([label for _, label in rows])
    sampled = float(labels.mean()) if rows else 0.0
    share = sampled if toxic_share is None else toxic_share
    whole = [words_of(text) for text, _ in rows]
    texts = [sorted(set(words)) for words in whole]
    common = Counter(c for words in texts for w in words for c in w).most_common(_ALPHABET - 4)
    model = ToxicityModel({c: n + 3 for n, (c, _) in enumerate(sorted(common))}, np.zeros(_ALPHABET**4, np.float32), -1.0, np.zeros(5))
    if min(labels.sum(), (1 - labels).sum(), len(rows)) < 2 or not any(texts):
        model.scale[-1] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return model
    vocabulary = sorted(set().union(*texts))
    place = {w: n for n, w in enumerate(vocabulary)}
    places = [np.array([place[w] for w in words], int) for words in texts]
    coded, owners = model.windows(vocabulary)
    first = np.searchsorted(owners, np.arange(len(vocabulary) + 1))
    uses = np.array([
        np.bincount(np.concatenate([p for p, label in zip(places, labels) if label == side]), minlength=len(vocabulary))
        / (labels == side).sum() for side in (0, 1)
    ])

    def worst_windows(margins: np.ndarray, side: int) -> Counter:
        """The worst window of each text with this label, with the number of texts."""
        by_word = np.maximum.reduceat(margins, first[:-1])
        words = Counter(int(p[by_word[p].argmax()]) for p, label in zip(places, labels) if label == side and len(p))
        return Counter({int(first[w] + margins[first[w] : first[w + 1]].argmax()): n for w, n in words.items()})

    margins = _sums(coded, _mean_difference(coded, uses[:, owners]))
    clean = Counter()
    for _ in range(rounds):
        toxic = worst_windows(margins, 1)
        clean |= worst_windows(margins, 0)
        _fit_windows(model, coded, toxic or Counter([0]), clean or Counter([0]), landmarks)
        margins = _sums(coded, model.weights) + model.bias
    by_word = dict(zip(vocabulary, np.maximum.reduceat(margins, first[:-1]).tolist()))
    hits = {w for w, m in by_word.items() if m > 0}
    weight = np.where(labels > 0, share / sampled, (1 - share) / (1 - sampled))
    x = np.array([model.evidence(words, max(map(by_word.get, words), default=-2.0), hits) for words in whole])

    def slope(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        return weight * (p - labels), weight * p * (1 - p) + 1e-6

    model.scale = _newton(x, slope, 0.1)
    return model


def training_rows(docs: DataFrame, labels: DataFrame, most: int = 6000) -> tuple[list[tuple[str, int]], float]:
    """At most ``most`` labelled texts, half of them toxic if there are enough, chosen by a hash.

    Also returns the share of toxic ones among all labels that may be learnt from.
    Every fifth document is held out, by the checksum of its doc_id.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(most // 2).union(
        known.where("toxic = 0").orderBy(order).limit(most // 2)
    )
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked), "doc_id")
    ordered = texts.orderBy("doc_id").select("text", "toxic")
    return [(r.text, int(r.toxic)) for r in ordered.toLocalIterator()], float(share)


def held_out():
    """Whether a document is kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_texts(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Add ``score`` (0 to 1) to the columns ``keep`` of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, margins, toxic = shared.value, {}, set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                texts = [words_of(t.as_py()) for t in rows.column("text_")]
                if len(margins) > _WORDS_KEPT:
                    margins.clear()
                    toxic.clear()
                new = list(set().union(*texts).difference(margins))
                found = model.margins(new).tolist()
                margins.update(zip(new, found))
                toxic.update(w for w, m in zip(new, found) if m > 0)
                scores = model.probabilities(
                    [model.evidence(w, max(map(margins.__getitem__, w), default=-2.0), toxic) for w in texts]
                )
                yield pa.RecordBatch.from_arrays([*map(rows.column, keep), pa.array(scores, pa.float64())], [*keep, "score"])

    schema = StructType([*docs.select(*keep).schema.fields, StructField("score", DoubleType())])
    return docs.select(*keep, whole_text().alias("text_")).mapInArrow(score, schema)


def label_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id, held_out, score and predicted (1 from a score of 0.5) for every row.

    The model sees texts only. Null doc_ids are scored and never held out; repeated rows get equal
    scores; labels without a document are ignored.
    """
    scored = score_texts(docs, train(*training_rows(docs, labels)), ["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` that score below 0.5, whole and unchanged.

    Each row's own score decides, so null and repeated doc_ids do no harm.
    """
    rows = numbered(docs, "scored-rows")
    scores = score_texts(rows.select("number", "row.text"), train(*training_rows(docs, labels)), ["number"])
    return without(rows, scores.where("score >= 0.5"), "toxic-rows")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents under root with a model learnt from its labels."""
    return label_toxicity(documents(spark, root), read_parquet(spark, f"{root}/labels.parquet"))
