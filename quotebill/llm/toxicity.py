"""Toxicity scores by a chain of linear classifiers.

The categories are predicted one after another. Each classifier sees the words of a text
and the probabilities of all earlier categories. While it is trained, those probabilities
come from models that didn't see the text (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .class_sample import draw_per_class
from .linear_models import Rows, fit_ftrl, softmax
from .staging import release_worker_memory

#: Hash buckets of word features, and the word beginnings that count as features.
BUCKETS = 1 << 18
STEMS = (4, 5, 6)
#: About this many labelled documents are drawn to fit the classifiers.
TRAINING_DOCS = 5000
FOLDS = 4
#: Features in fewer training texts than this teach nothing and are left out.
MIN_TEXTS = 4
_CACHE_WORDS = 1 << 17


def word_features(word: str) -> list[int]:
    """Buckets of a word and of its first letters, without case and outer punctuation."""
    letters = word.lower().strip("".join(c for c in word if not c.isalnum()))
    forms = {letters, *(f"{letters[:n]}*" for n in STEMS if len(letters) >= n)} if letters else ()
    return [crc32(f.encode("utf-8", "replace")) % BUCKETS for f in forms]


def _features(text: str | None, known: dict[str, list[int]]) -> set[int]:
    words = set((text or "").split())
    if len(known) > _CACHE_WORDS:
        known.clear()
    for word in words.difference(known):
        known[word] = word_features(word)
    return set().union(*map(known.__getitem__, words))


class ToxicityChain(NamedTuple):
    """Per category, in order: weights of the word features, of the earlier categories'
    probabilities, and of the constant 1 (the last)."""

    categories: list[str]
    weights: list[np.ndarray]

    def useful(self) -> np.ndarray:
        """Word features with a weight in any category."""
        return np.any([w[:BUCKETS] != 0 for w in self.weights], axis=0)

    def probabilities(self, features: np.ndarray) -> list[float]:
        earlier: list[float] = []
        for w in self.weights:
            score = w[features].sum() + w[BUCKETS : BUCKETS + len(earlier)] @ np.array(earlier, float) + w[-1]
            earlier.append(float(1 / (1 + np.exp(-np.clip(score, -50, 50)))))
        return earlier


def draw_labelled(rows: DataFrame, id: str, categories: Sequence[str], most: int = TRAINING_DOCS) -> DataFrame:
    """About ``most`` of the ``rows`` with any label, drawn by ``id`` and equally many of each combination
    of labels as far as there are."""
    known = rows.where(F.coalesce(*categories).isNotNull())
    return draw_per_class(known, id, F.array_join(F.array(*[F.col(c).cast("string") for c in categories]), ",", "?"), most)


def train(docs: DataFrame, id: str, text: str, categories: Sequence[str], training_docs: int = TRAINING_DOCS) -> ToxicityChain:
    """Learn the chain of ``categories``: 0/1 columns of ``docs``, null where unknown.

    About ``training_docs`` of the rows are used (see ``draw_labelled``); their word features are what
    reaches the driver. A category without both values gets its constant.
    """
    drawn = draw_labelled(docs.where(F.col(text).isNotNull()), id, categories, training_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, list[int]] = {}
        for batch in batches:
            found = [np.array(sorted(_features(t.as_py(), words)), "<i4").tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["features", "labels"])

    labels = F.transform(F.array(*categories), lambda c: c.cast("int"))
    sample = drawn.select(text, labels.alias("labels")).mapInArrow(run, "features binary, labels array<int>").toArrow()
    marks = sample["labels"].to_pylist()
    words = [np.frombuffer(f.as_py(), "<i4") for f in sample["features"]]
    del sample
    seen = np.zeros(BUCKETS, np.int64)
    for w in words:
        seen[w] += 1
    words = [w[seen[w] >= MIN_TEXTS] for w in words]
    order = sorted(range(len(words)), key=lambda i: words[i].tobytes())  # rows come in any order
    chain = _fit_chain([words[i] for i in order], [marks[i] for i in order], len(categories))
    return ToxicityChain(list(categories), chain)


def _fit_chain(words: list[np.ndarray], labels: list[list[int | None]], categories: int) -> list[np.ndarray]:
    size = BUCKETS + categories
    # Equal texts share a fold, or a copy would tell the answer.
    fold = np.array([crc32(w.tobytes()) % FOLDS for w in words], int)
    earlier: list[np.ndarray] = []
    chain = []
    for c in range(categories):
        truth = np.array([-1 if r[c] is None else r[c] for r in labels], int)
        extra = np.arange(BUCKETS, BUCKETS + c)
        features = [np.concatenate([w, extra, [size - 1]]) for w in words]
        values = [np.concatenate([np.ones(len(w)), [e[i] for e in earlier], [1.0]]) for i, w in enumerate(words)]
        rows = Rows.of(features, values)

        def fit(use: np.ndarray) -> np.ndarray:
            use = np.flatnonzero(use & (truth >= 0))
            weights = np.zeros(size)
            if len(set(truth[use])) < 2:
                weights[-1] = 0.0 if not len(use) else 20.0 * (2 * truth[use[0]] - 1)
                return weights
            # Chance gradients of useless features add up with the texts, so the penalty does too.
            l1 = max(1.5, 0.002 * len(use))
            both = fit_ftrl(rows.take(use), truth[use], 2, size, l1=l1, l2=0.1, rate=1.0, batch=min(256, 1 + len(use) // 20), epochs=8)
            return both[:, 1] - both[:, 0]

        chain.append(fit(np.ones(len(words), bool)))
        if c + 1 < categories:
            unseen = np.zeros(len(words))
            for f in range(FOLDS):
                out = np.flatnonzero(fold == f)
                scores = rows.take(out).scores(fit(fold != f)[:, None])
                unseen[out] = softmax(np.concatenate([np.zeros_like(scores), scores], axis=1))[:, 1]
            earlier.append(unseen)
    return chain


def predict(docs: DataFrame, text: str, chain: ToxicityChain, keep_text: bool = False) -> DataFrame:
    """``docs`` with column ``text`` replaced by ``<category>_score``, from 0 to 1, for each
    category; with ``keep_text`` the text stays too. Null and empty texts are scored as texts
    without words."""
    names = [f"{c}_score" for c in chain.categories]
    kept = [c for c in docs.columns if c not in names and (keep_text or c != text)]
    sent = kept if keep_text else [*kept, text]
    at = sent.index(text)
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(n, T.DoubleType()) for n in names)])
    useful = np.packbits(chain.useful())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_memory()
        known: dict[str, list[int]] = {}
        counts = np.unpackbits(useful)[:BUCKETS]
        for batch in batches:
            found = []
            for value in batch.column(at):
                words = set((value.as_py() or "").split())
                if len(known) > _CACHE_WORDS:
                    known.clear()
                for word in words.difference(known):
                    known[word] = [f for f in word_features(word) if counts[f]]
                features = set().union(*map(known.__getitem__, words))
                found.append(chain.probabilities(np.fromiter(features, np.int64, len(features))))
            scores = np.array(found, float).reshape(-1, len(names))
            arrays = [*batch.columns[: len(kept)], *(pa.array(s) for s in scores.T)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(*sent).mapInArrow(run, schema)
