"""Exact BM25 search by block-max pruning.

The corpus is indexed in segments of a few thousand documents: posting lists by term, and
for blocks of neighbouring documents the largest weight each term reaches in them. As in
block-max WAND, a block is opened for a query only if the sum of these maxima over the
query's terms could still beat the query's k-th best document so far. The test and the
scores of opened blocks are worked out for many queries at once as matrix products. All
segments weigh terms by the statistics of the whole corpus, so their best documents merge
into the exact overall ranking.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import saved_table

K1, B = 1.2, 0.75
#: Documents and words at which a segment is closed, and documents of a block.
SEGMENT_DOCS, SEGMENT_WORDS = 4096, 4_000_000
BLOCK_DOCS = 64
#: Queries searched together, on average; their terms pass through the driver.
QUERY_BLOCK = 4096
#: Queries scored at once.
_CHUNK = 512
#: Neighbouring documents scored at once, a multiple of ``BLOCK_DOCS``, and scores worked out exactly at once.
_STRETCH, _EXACT = 256, 2048
#: A term in more than one of so many documents of a segment is kept as a dense row.
_DENSE = 32
#: Weights are rounded to this many binary digits: sums are then exact in any order, so
#: equal documents tie.
_DIGITS = 1 << 19

_words = regex.compile(r"\w+").findall
_SEGMENT = "docs binary, lengths binary, terms binary, starts binary, postings binary, counts binary, n_docs bigint, n_words bigint"


def _term_ids(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w.encode()) for w in words), np.uint64, len(words))


def _segment(ids: list[int], texts: list[np.ndarray], vocabulary: dict[str, int]) -> dict:
    """One index segment; documents with the same commonest word lie together, so blocks
    mostly hold one language or topic. Terms are 64-bit hashes of words."""
    lengths = np.array([len(t) for t in texts], np.int64)
    terms = _term_ids(list(vocabulary))
    local = np.concatenate(texts)
    pairs, counts = np.unique(np.repeat(np.arange(len(ids)), lengths) * len(terms) + local, return_counts=True)
    docs, local = np.divmod(pairs, max(1, len(terms)))
    commonest = np.full(len(ids), -1)
    by_count = np.lexsort((local, counts))
    commonest[docs[by_count]] = local[by_count]
    order = np.lexsort((lengths, commonest))
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    rank = np.empty(len(terms), np.int64)
    by_term = np.argsort(terms)
    rank[by_term] = np.arange(len(terms))
    sort = np.lexsort((place[docs], rank[local]))
    starts = np.concatenate([[0], np.cumsum(np.bincount(local, minlength=len(terms))[by_term])])
    return {
        "docs": np.array(ids, "<i8")[order].tobytes(), "lengths": lengths[order].astype("<i4").tobytes(),
        "terms": terms[by_term].astype("<u8").tobytes(), "starts": starts.astype("<i4").tobytes(),
        "postings": place[docs][sort].astype("<u2").tobytes(), "counts": counts[sort].astype("<i4").tobytes(),
        "n_docs": len(ids), "n_words": int(lengths.sum()),
    }


def build_index(docs: DataFrame, id: str, text: str) -> DataFrame:
    """The index segments of all rows with an ``id`` (an integer); words are compared in lower
    case. Null texts are empty: they count in the statistics but match nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            vocabulary: defaultdict[str, int] = defaultdict()
            vocabulary.default_factory = vocabulary.__len__
            return [], [], vocabulary, 0

        ids, texts, vocabulary, size = fresh()

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_segment(ids, texts, vocabulary)])

        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                words = _words((value.as_py() or "").lower())
                ids.append(key.as_py())
                texts.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if len(ids) >= SEGMENT_DOCS or size >= SEGMENT_WORDS:
                    yield close()
                    ids, texts, vocabulary, size = fresh()
        if ids:
            yield close()

    known = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("bigint"), text)
    return saved_table(known.mapInArrow(run, _SEGMENT), "search-index")


class _Queries:
    """A block of queries: their ids, all their different terms with inverse document
    frequencies, and for each query which of the terms it has."""

    def __init__(self, ids: np.ndarray, terms: list[np.ndarray]):
        self.ids = ids
        self.terms, self.term = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]), return_inverse=True)
        self.query = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        self.idf = np.zeros(len(self.terms))


def _read_queries(queries: DataFrame, id: str, text: str) -> _Queries:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_term_ids(sorted(set(_words((t.as_py() or "").lower())))).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "terms"])

    rows = queries.select(F.col(id).cast("bigint").alias("id"), text).mapInArrow(run, "id bigint, terms binary").toArrow()
    return _Queries(rows["id"].to_numpy(), [np.frombuffer(t.as_py(), np.uint64) for t in rows["terms"]])


def _document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the corpus each of the sorted ``terms`` occurs."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for own, starts in zip(batch.column(0), batch.column(1)):
                own = np.frombuffer(own.as_py(), "<u8")
                _, here, there = np.intersect1d(own, shared.value, assume_unique=True, return_indices=True)
                seen[there] += np.diff(np.frombuffer(starts.as_py(), "<i4"))[here]
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["term", "n"])

    found = index.select("terms", "starts").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def _rounded(x: np.ndarray) -> np.ndarray:
    return np.round(x * _DIGITS) / _DIGITS


class _Best:
    """The ``k`` best documents of each query so far: higher score first, then lower id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.floor = np.zeros(queries)  # no document below it can enter
        self.query, self.doc, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        new = (score > 0) & (score >= self.floor[query])
        query = np.concatenate([self.query, query[new]])
        doc, score = np.concatenate([self.doc, doc[new]]), np.concatenate([self.score, score[new]])
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.floor[query[last]] = score[last]
        kept = rank < self.k
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]


def _search_segment(row: dict, q: _Queries, average: float, best: _Best) -> None:
    docs, lengths = np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["lengths"], "<i4")
    terms, starts = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["starts"], "<i4")
    n = -(-len(docs) // BLOCK_DOCS) * BLOCK_DOCS
    _, here, there = np.intersect1d(terms, q.terms, assume_unique=True, return_indices=True)
    sizes = np.diff(starts)[here]
    place, count = np.frombuffer(row["postings"], "<u2").astype(np.int64), np.frombuffer(row["counts"], "<i4")
    weight = _rounded(count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[place] / average)))

    common = sizes * _DENSE > len(docs)
    # Rounded weights are exact in single precision, which halves the work of the products.
    dense = np.zeros((int(common.sum()), n), np.float32)
    for i, t in enumerate(here[common]):
        dense[i, place[starts[t] : starts[t + 1]]] = weight[starts[t] : starts[t + 1]]
    maxima = dense.reshape(len(dense), -1, BLOCK_DOCS).max(axis=2)
    # Neighbouring documents are alike, so each stretch of them lacks most terms.
    stretches = []
    for start in range(0, n, _STRETCH):
        used = np.flatnonzero(maxima[:, start // BLOCK_DOCS : (start + _STRETCH) // BLOCK_DOCS].any(axis=1))
        stretches.append((start, used, dense[used, start : start + _STRETCH]))
    row_of = np.full(len(q.terms), -1)
    row_of[there[common]] = np.arange(len(dense))
    rare_of = np.full(len(q.terms), -1)
    rare_of[there[~common]] = here[~common]
    del dense
    idf = np.zeros(len(terms))
    idf[here] = q.idf[there]
    scores = weight * np.repeat(idf, np.diff(starts))

    for at in range(0, len(q.ids), _CHUNK):
        size = min(_CHUNK, len(q.ids) - at)
        own = slice(*np.searchsorted(q.query, [at, at + size]))
        query, term = q.query[own] - at, q.term[own]
        wanted = np.zeros((size, len(maxima)), np.float32)
        has = row_of[term] >= 0
        wanted[query[has], row_of[term[has]]] = q.idf[term[has]]
        # Scores by rare terms, from their posting lists.
        has = rare_of[term] >= 0
        lists, query = rare_of[term[has]], query[has]
        long = starts[lists + 1] - starts[lists]
        ends = np.cumsum(long)
        posting = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[lists] - (ends - long), long)
        cell = np.repeat(query, long) * n + place[posting]
        rare = np.bincount(cell, scores[posting], size * n).reshape(size, n)

        # Sums in single precision are off by less than this part, so they only tell what to look at.
        sure = 1 - (len(maxima) + 4) * 2.0**-23
        bound = (wanted @ maxima + rare.reshape(size, -1, BLOCK_DOCS).max(axis=2)) / sure
        # First the most promising stretch of each query, which lifts its floor; then whatever
        # blocks can still reach it.
        first = np.zeros(bound.shape, bool)
        best_stretch = bound.argmax(axis=1) * BLOCK_DOCS // _STRETCH
        first[np.arange(bound.shape[1]) * BLOCK_DOCS // _STRETCH == best_stretch[:, None]] = True
        for opened in (first, ~first):
            opened &= (bound > 0) & (bound >= best.floor[at : at + size, None])
            found = []
            for start, used, weights in stretches:
                who = np.flatnonzero(opened[:, start // BLOCK_DOCS : (start + _STRETCH) // BLOCK_DOCS].any(axis=1))
                if not len(who):
                    continue
                own_terms = wanted[who[:, None], used]
                others = rare[who, start : start + _STRETCH]
                rough = own_terms @ weights + others
                floor = best.floor[at + who]
                if rough.shape[1] > best.k:
                    floor = np.maximum(floor, sure * np.partition(rough, -best.k, axis=1)[:, -best.k])
                i, j = np.nonzero((rough > 0) & (rough >= sure * floor[:, None]))
                for some in range(0, len(i), _EXACT):
                    a, b = i[some : some + _EXACT], j[some : some + _EXACT]
                    score = np.einsum("ij,ij->i", own_terms[a].astype(float), weights.T[b].astype(float)) + others[a, b]
                    found.append((at + who[a], docs[start + b], score))
            if found:
                best.add(*map(np.concatenate, zip(*found)))


def top_k(docs: DataFrame, queries: DataFrame, id: str, text: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row of ``queries`` the ``k`` documents of ``docs``
    with the highest BM25 score, ties by the lower ``id``; both tables have ``id`` and ``text``.

    Each different word of a query counts once. Documents without any of its words aren't
    answers, so a query may have fewer than ``k`` or none. Rows without an ``id`` are left out.
    Queries are searched in blocks of bounded size, each against all of the index.
    """
    index = build_index(docs, id, text)
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    queries = queries.where(F.col(id).isNotNull())
    blocks = max(1, math.ceil(queries.select(id).count() / QUERY_BLOCK))
    found = None
    for block in range(blocks if n_docs else 1):
        part = _read_queries(queries.where(F.pmod(F.xxhash64(F.col(id)), F.lit(blocks)) == block), id, text)
        seen = _document_frequencies(index, part.terms)
        part.idf = _rounded(np.log(1 + ((n_docs or 0) - seen + 0.5) / (seen + 0.5)))
        answers = _search(index, part, max(1.0, (n_words or 0) / max(1, n_docs or 0)), k)
        found = answers if found is None else found.unionByName(answers)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("doc").alias(id), "score")


def _search(index: DataFrame, queries: _Queries, average: float, k: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        best = _Best(len(q.ids), k)
        for batch in batches:
            for i in range(batch.num_rows):
                _search_segment(batch.slice(i, 1).to_pylist()[0], q, average, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(q.ids[best.query]), pa.array(best.doc), pa.array(best.score)], names=["query_id", "doc", "score"])

    return index.select("docs", "lengths", "terms", "starts", "postings", "counts").mapInArrow(
        run, "query_id bigint, doc bigint, score double")
