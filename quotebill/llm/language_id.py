"""Language identification by a sparse linear model on TF-IDF weighted character n-grams.

Document frequencies are counted over every training document; the classifier itself is
fitted on a bounded sample of them, and its confidence calibrated on a part it didn't see.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .class_sample import draw_per_class
from .linear_models import Rows, fit_ftrl, fit_temperature, softmax
from .staging import release_worker_memory

#: Hash buckets of n-grams.
BUCKETS = 1 << 15
#: About this many documents are drawn to fit the classifier.
TRAINING_DOCS = 3000
#: The prediction for a text that is null or has no letter.
UNDETERMINED = "und"
#: N-grams in at least this share of a language's training texts are familiar in it.
FAMILIAR = 0.02

#: Characters of two UTF-16 units, and halves without their other one.
_RARER = re.compile(r"[\ud800-\udfff\U00010000-\U0010ffff]")
#: UTF-16 units as themselves if they are letters or halves of rarer ones, else a blank.
_LETTERS = np.array([c if 0xD800 <= c < 0xE000 or chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint16)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's n-grams of one to three characters occur in the lower-cased
    text, any run of other characters than letters being one blank. None without a letter."""
    units = lambda t: np.frombuffer(t.encode("utf-16-le", "surrogatepass"), np.uint16)
    lower = (text or "").lower()
    codes = units(lower)
    if (codes >> 11 == 0xD800 >> 11).any():
        codes = units(_RARER.sub(lambda c: c[0] if c[0].isalpha() else " ", lower))
    codes = _LETTERS[codes]
    letter = codes != 32
    if not letter.any():
        return None
    letter[1:] |= letter[:-1].copy()
    one = codes[letter].astype(np.uint32) * np.uint32(2654435761)
    one ^= one >> np.uint32(15)
    two = one[:-1] * np.uint32(31) + one[1:]
    three = two[:-1] * np.uint32(31) + one[2:]
    grams = np.concatenate([one, two * np.uint32(2246822519), three * np.uint32(3266489917)]) >> np.uint32(17)
    return np.bincount(grams.astype(np.intp), minlength=BUCKETS)


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    familiar: np.ndarray  # buckets x languages
    least_familiar: float  # the lowest share of familiar n-grams in held-out texts

    def scores(self, counts: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(counts)
        values = np.log1p(counts[used]) * self.idf[used]
        return values @ self.weights[used] / max(np.linalg.norm(values), 1e-9) / self.temperature

    def familiarity(self, counts: np.ndarray, language: int) -> float:
        """The share of a text's n-grams that are familiar in a language."""
        return float(counts @ self.familiar[:, language] / counts.sum())

    def predict(self, text: str | None, known_only: bool = False) -> tuple[str, float]:
        """The language of ``text`` and the model's confidence in it, from 0 to 1. With
        ``known_only`` a text less familiar than any held-out one has no language."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(counts)[None, :])[0]
        best = int(chances.argmax())
        if known_only and self.familiarity(counts, best) < self.least_familiar:
            return UNDETERMINED, 0.0
        return self.languages[best], float(chances[best])


def _document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and how many texts have letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_memory()
        seen, texts = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                counts = gram_counts(value.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    texts += 1
        seen[-1] = texts
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "n"])

    found = docs.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # one row per bucket at most
    seen = np.zeros(BUCKETS + 1, np.int64)
    seen[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return seen[:-1], int(seen[-1])


def train(docs: DataFrame, id: str, text: str, language: str, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn languages from rows of ``docs`` with a known ``language``. All of them count for
    document frequencies; about ``training_docs``, drawn by ``id`` and equally many of each language
    as far as it has them, fit the classifier. With no
    labelled letter at all the model knows no language and answers ``und``."""
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    seen, texts = _document_frequencies(known, text)
    idf = np.log((1 + texts) / (1 + seen)) + 1
    drawn = draw_per_class(known, id, F.col(language).cast("string"), training_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, value in zip(batch.column(0), batch.column(1)):
                counts = gram_counts(value.as_py())
                if counts is not None:
                    used = np.flatnonzero(counts)
                    rows.append((name.as_py(), used.astype("<i4").tobytes(), counts[used].astype("<i4").tobytes()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("language", "grams", "counts"), r)) for r in rows],
                pa.schema([("language", pa.string()), ("grams", pa.binary()), ("counts", pa.binary())]))

    sample = drawn.select(F.col(language).cast("string"), text).mapInArrow(
        run, "language string, grams binary, counts binary").toArrow().to_pylist()
    sample.sort(key=lambda r: (r["language"], r["grams"]))  # rows come in any order
    languages = sorted({r["language"] for r in sample})
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 1)), 1.0, np.zeros((BUCKETS, 1), bool), 0.0)
    grams = [np.frombuffer(r["grams"], "<i4") for r in sample]
    values = []
    for r, used in zip(sample, grams):
        v = np.log1p(np.frombuffer(r["counts"], "<i4")) * idf[used]
        values.append(v / np.linalg.norm(v))
    rows, labels = Rows.of(grams, values), np.array([languages.index(r["language"]) for r in sample])
    unseen = np.random.default_rng(11).random(len(labels)) < 0.2
    unseen[np.unique(labels, return_index=True)[1]] = False  # no language is left out of the fit
    if unseen.all() or not unseen.any():
        unseen = np.zeros(len(labels), bool)
    fit = np.flatnonzero(~unseen)
    weights = fit_ftrl(rows.take(fit), labels[fit], len(languages), BUCKETS, l1=0.02, l2=0.01)
    temperature = fit_temperature(rows.take(np.flatnonzero(unseen)).scores(weights), labels[unseen]) if unseen.any() else 1.0
    familiar = np.zeros((BUCKETS, len(languages)), bool)
    for k in range(len(languages)):
        texts_of = [grams[i] for i in fit if labels[i] == k]
        familiar[:, k] = np.bincount(np.concatenate(texts_of), minlength=BUCKETS) >= max(1, FAMILIAR * len(texts_of))
    model = LanguageModel(languages, idf, weights, temperature, familiar, 0.0)
    shares = []
    for i in np.flatnonzero(unseen):
        counts = np.zeros(BUCKETS, np.int64)
        counts[grams[i]] = np.frombuffer(sample[i]["counts"], "<i4")
        shares.append(model.familiarity(counts, labels[i]))
    return model._replace(least_familiar=min(shares, default=0.0))


def predict(
    docs: DataFrame, text: str, model: LanguageModel, name: str = "lang_pred", score: str = "score", keep_text: bool = False,
    known_only: bool = False,
) -> DataFrame:
    """``docs`` with column ``text`` replaced by the predicted language ``name`` and the
    model's confidence ``score``; ``und`` and 0 where the text is null or has no letter. With
    ``keep_text`` the text stays too, and with ``known_only`` texts in languages that the model
    doesn't know are ``und`` as well."""
    kept = [c for c in docs.columns if c not in (name, score) and (keep_text or c != text)]
    sent = kept if keep_text else [*kept, text]
    at = sent.index(text)
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, T.StringType()), T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_memory()
        for batch in batches:
            found = [model.predict(t.as_py(), known_only) for t in batch.column(at)]
            answers = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *answers], names=schema.names)

    return docs.select(*sent).mapInArrow(run, schema)


def part_of(id: Column) -> Column:
    """One of four parts that a document belongs to for good, by its id's text."""
    return F.pmod(F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")), F.lit(4))
