"""Mine phrases whose words occur together far more often than chance would have it.

Set-oriented mining: the occurrences of all phrases of one length are a saved relation, sorted
by piece of text and position. Merging it with itself at adjacent positions gives the
occurrences of longer phrases; these are grouped and counted, and only occurrences of frequent
groups are kept for the next length.

A relation is kept as blocks of positions, each with the phrase that starts there, if there is one.
A position is left free between pieces, so no phrase crosses them. Words and phrases are named by
64-bit hashes.

Most words and pairs of words are rare. They are only counted, under short keys that are added up in
each task and packed before they are moved; no relation holds them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import arrow_batches, saved_table

#: Most words of a phrase, and fewest occurrences of one worth looking at.
LONGEST = 5
LEAST = 100
#: Phrases that each language returns.
TOP = 2000
UNKNOWN = "und"

#: Characters that end a piece of text; blanks and tabs part words.
PIECE_ENDS = b".,;:!?\n\v\f\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(PIECE_ENDS)] = 2
#: Bytes of text in a block, and its columns.
_BLOCK = 1 << 19
_RELATION = "places binary, codes binary, names binary"
#: Bytes that a Python worker gets at a time: some blocks, however large a file's part is.
_BATCH = "4m"
#: Groups are counted under so many keys at first. Those that may be frequent are marked in a bitmap
#: of a fixed number of bits; a chance hit costs time only, as exact counts follow.
_KEY_BITS = 34
_MAP_BITS = 26
_MAP_PART = 1 << 15
#: Counts, and words with theirs, that a task adds up before it hands them on, and bits of the number of parts it hands on.
_HELD = 1 << 20
_HELD_WORDS = 1 << 18
_PART_BITS = 9


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of the phrase that two overlapping phrases make, or 0 where either is missing."""
    name = _mixed(left * np.uint64(3) + _mixed(right))
    return np.where((left != 0) & (right != 0), name, np.uint64(0))


def _words_of(text: np.ndarray, language: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the words of ``text`` (lower-case bytes) with 0 between pieces, and where the words
    start and end. The names depend on the number ``language`` too."""
    kind = _KIND[text]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    length = ends - starts
    own = np.flatnonzero(kind == 0)
    place = (own - np.repeat(starts, length)).astype(np.uint64)
    # A sum of letters, each times a random-looking odd number for its place in the word.
    letters = (_mixed(place + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)) * (text[own] + np.uint64(1))
    first = np.concatenate([[0], np.cumsum(length)[:-1]])
    names = _mixed(np.add.reduceat(letters, first) + np.uint64(language)) | np.uint64(1)
    pieces = np.cumsum(kind == 2)[starts]
    at = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(np.diff(pieces) > 0)])
    placed = np.zeros(at[-1] + 1, np.uint64)
    placed[at] = names
    return placed, starts, ends


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts put together to blocks of one language each, in lower case."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size: Counter[str] = Counter()
    for batch in batches:
        for language, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            waiting[name := language.as_py()].append(text.as_py())
            size[name] += len(waiting[name][-1]) + 1
            if size[name] >= _BLOCK or size.total() >= 8 * _BLOCK:
                fullest = max(size, key=size.__getitem__)
                del size[fullest]
                yield fullest, b"\n".join(waiting.pop(fullest)).lower()
        pa.default_memory_pool().release_unused()
    for language, texts in waiting.items():
        yield language, b"\n".join(texts).lower()


def _named_words(language: str, whole: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _words_of(np.frombuffer(whole, np.uint8), xxhash.xxh64_intdigest(language.encode()))


def _candidate_words(texts: DataFrame, least: int) -> DataFrame:
    """``name``, cut to ``_KEY_BITS`` bits, of all words that may occur ``least`` times in a language."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for block in _by_language(batches):
            placed = _named_words(*block)[0]
            yield _short_keys(placed[placed != 0])

    return _sums(texts, counts, least, _KEY_BITS)


def word_occurrences(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Blocks of the relation of single words marked in ``frequent``, each of one language ``lang``, with
    ``total``, the number of all words. The last of some blocks of a language has the ``words`` that all
    of these hold, as ``array<struct<word, name, n>>``."""
    schema = f"{_RELATION}, lang string, total bigint, words array<struct<word:string,name:bigint,n:bigint>>"

    def row(language: str, placed: np.ndarray, total: int, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        names, n, words = found
        words = pa.array(words.tolist(), pa.binary()).cast(pa.string())
        return _block(placed, {
            "lang": pa.array([language]), "total": pa.array([total]),
            "words": _one_list([words, names.view(np.int64), n], ["word", "name", "n"])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, tuple[np.ndarray, int, tuple[np.ndarray, ...]]] = {}
        for language, whole in _by_language(batches):
            placed, starts, ends = _named_words(language, whole)
            own = placed[placed != 0]
            at = np.flatnonzero(_marked(frequent, own))
            names, first, n = np.unique(own[at], return_index=True, return_counts=True)
            found = names, n, np.array([whole[a:b] for a, b in zip(starts[at[first]], ends[at[first]])], object)
            placed[~_marked(frequent, placed)] = 0
            if language in last:
                before, total, earlier = last[language]
                yield row(language, before, total, tuple(column[:0] for column in earlier))
                found = _added([earlier, found])
            last[language] = placed, len(own), found
            if sum(len(names) for _, _, (names, *_) in last.values()) >= _HELD_WORDS:
                yield from (row(name, *block) for name, block in last.items())
                last.clear()
        yield from (row(name, *block) for name, block in last.items())

    return texts.mapInArrow(run, schema)


def _one_list(columns: list, names: list[str]) -> pa.ListArray:
    """A column with one row, the list of structs made of ``columns``."""
    structs = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
    return pa.ListArray.from_arrays(pa.array([0, len(structs)], pa.int32()), structs)


def _block(phrases: np.ndarray, more: dict[str, pa.Array]) -> pa.RecordBatch:
    """A row of a relation: a bit for each position, set where a phrase starts, and these phrases as
    numbers of the different ``names``. Spark moves them as they are, far faster than lists."""
    names, codes = np.unique(phrases[phrases != 0], return_inverse=True)
    parts = np.packbits(phrases != 0), codes.astype("<u2" if len(names) <= 1 << 16 else "<u4"), names
    return pa.RecordBatch.from_pydict({**{k: pa.array([p.tobytes()], pa.binary()) for k, p in zip(("places", "codes", "names"), parts)}, **more})


def _phrases(places: bytes, codes: bytes, names: bytes) -> np.ndarray:
    """What ``_block`` was given, with up to seven more 0s at the end."""
    at = np.flatnonzero(np.unpackbits(np.frombuffer(places, np.uint8)))
    found = np.zeros(8 * len(places), np.uint64)
    if len(at):
        found[at] = np.frombuffer(names, np.uint64)[np.frombuffer(codes, f"<u{len(codes) // len(at)}")]
    return found


def _merged(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: phrases that start at a position and at the next one, and the longer
    phrase both make. Phrases not marked in ``frequent`` count as missing."""
    for batch in batches:
        for block in zip(*batch.columns):
            have = _phrases(*(part.as_py() for part in block))
            have[~_marked(frequent, have)] = 0
            yield have[:-1], have[1:], _joined(have[:-1], have[1:])
        pa.default_memory_pool().release_unused()


def _marked(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = names & np.uint64((1 << _MAP_BITS) - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 != 0


def _bitmap(names: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each ``name`` in the table."""
    place = F.col("name").bitwiseAND(F.lit((1 << _MAP_BITS) - 1)) + 1
    parts = names.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((1 << _MAP_BITS) // 8, np.uint8)
    for part, bits in parts.collect():  # at most the bitmap's size
        start = (part - 1) * _MAP_PART // 8
        bitmap[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _short_keys(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, n = np.unique(names & np.uint64((1 << _KEY_BITS) - 1), return_counts=True)
    return keys, n.astype(np.uint64)


def _added(counts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Each name once, in ascending order, with the sum of its counts and one of its other values."""
    names, n, *more = (np.concatenate(column) for column in zip(*counts))
    if not len(names):
        return names, n, *more
    order = np.argsort(names, kind="stable")
    names = names[order]
    first = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
    return names[first], np.add.reduceat(n[order], first), *(m[order[first]] for m in more)


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: those of small numbers shrink to nothing when moved."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _packed_names(names: np.ndarray) -> bytes:
    return _packed(np.diff(names, prepend=np.uint64(0)))


def _unpacked_names(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _parts(names: np.ndarray, bits: int) -> tuple[list[int], list[slice]]:
    """The parts that ascending ``names`` of ``bits`` bits fall in, by their first bits, and where each part is."""
    part = names >> np.uint64(bits - _PART_BITS)
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    spans = [slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]
    return [int(part[s.start]) for s in spans], spans


def _sums(
    blocks: DataFrame, counts: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]], least: int, bits: int = 64,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """``(name, n, *more)`` of the names of ``bits`` bits that ``counts`` finds ``least`` times in all ``blocks``."""
    columns = ["name", "n", *more]

    def parts(added: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        numbers, spans = _parts(added[0], bits)
        packed = [[_packed_names(added[0][s]) for s in spans], *([_packed(c[s]) for s in spans] for c in added[1:])]
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *(pa.array(p, pa.binary()) for p in packed)], names=["part", *columns])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for some in counts(batches):
            held.append(some)
            size += len(some[0])
            if size >= _HELD:
                held = [_added(held)]
                size = len(held[0][0])
                if size >= _HELD // 2:
                    yield parts(held[0])
                    held, size = [], 0
        if held:
            yield parts(_added(held))

    def add(part: pa.Table) -> pa.Table:
        rows = zip(*(part.column(c).to_pylist() for c in columns))
        added = _added([(_unpacked_names(names), *map(_unpacked, others)) for names, *others in rows])
        often = added[1] >= least
        return pa.table({name: column[often].view(np.int64) for name, column in zip(columns, added)})

    packed = blocks.mapInArrow(pack, "part int, " + ", ".join(f"{c} binary" for c in columns))
    return packed.groupBy("part").applyInArrow(add, ", ".join(f"{c} bigint" for c in columns))


def _frequent_words(relation: DataFrame, least: int) -> DataFrame:
    """``(name, lang, word, n)`` of all words that occur ``least`` times in a language. Nearly every task
    meets the frequent words, so they are handed on as packed parts, not as rows."""

    def parts(language: str, added: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        names, n, words = added
        numbers, spans = _parts(names, 64)
        packed = [_packed_names(names[s]) for s in spans], [_packed(n[s]) for s in spans], ["\n".join(words[s]).encode() for s in spans]
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(spans), pa.string()), pa.array(numbers, pa.int32()), *(pa.array(p, pa.binary()) for p in packed)],
            names=["lang", "part", "name", "n", "word"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for language, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                name, n, word = (words.values.field(c).to_numpy(zero_copy_only=False) for c in ("name", "n", "word"))
                if len(name):
                    found = name.view(np.uint64), n, word
                    held[language] = _added([held[language], found] if language in held else [found])
            if sum(len(names) for names, *_ in held.values()) >= _HELD_WORDS:
                yield from (parts(*some) for some in held.items())
                held.clear()
        yield from (parts(*some) for some in held.items())

    def add(part: pa.Table) -> pa.Table:
        rows = zip(*(part.column(c).to_pylist() for c in ("name", "n", "word")))
        names, n, words = _added([(_unpacked_names(a), _unpacked(b), np.array(c.decode().split("\n"), object)) for a, b, c in rows])
        often = n >= least
        return pa.table({
            "name": names[often].view(np.int64), "lang": pa.array([part.column("lang")[0].as_py()] * int(often.sum()), pa.string()),
            "word": pa.array(words[often], pa.string()), "n": n[often].view(np.int64)})

    packed = relation.select("lang", "words").mapInArrow(pack, "lang string, part int, name binary, n binary, word binary")
    return packed.groupBy("lang", "part").applyInArrow(add, "name bigint, lang string, word string, n bigint")


def _candidate_groups(relation: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """``name``, cut to ``_KEY_BITS`` bits, of all groups of longer phrases that may occur ``least`` times."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for _, _, longer in _merged(batches, frequent):
            yield _short_keys(longer[longer != 0])

    return _sums(relation.select("places", "codes", "names"), counts, least, _KEY_BITS)


def _longer_occurrences(relation: DataFrame, shorter: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Blocks of the relation of phrases one word longer, cut to those marked in ``frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, longer in _merged(batches, shorter):
            longer[~_marked(frequent, longer)] = 0
            if longer.any():
                yield _block(longer, {})

    return relation.select("places", "codes", "names").mapInArrow(run, _RELATION)


def _groups(relation: DataFrame, shorter: np.ndarray, frequent: np.ndarray, least: int) -> DataFrame:
    """``(name, first, last, n)``: which two phrases make each longer one marked in ``frequent``, and how
    often, if that is ``least`` times."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for first, last, longer in _merged(batches, shorter):
            found = np.flatnonzero(_marked(frequent, longer) & (longer != 0))
            names, at, n = np.unique(longer[found], return_index=True, return_counts=True)
            yield names, n.astype(np.uint64), first[found[at]], last[found[at]]

    return _sums(relation.select("places", "codes", "names"), counts, least, more=("first", "last"))


def frequent_phrases(docs: DataFrame, language: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times in a language, and ``(lang, n)``,
    the number of words of each.

    Phrases come as ``(name, lang, words, starts, ends, longer)``: ``starts[i]`` and ``ends[i]``
    count the occurrences of the phrase's first and last ``i + 1`` words, and ``longer`` those of the
    most frequent phrase that is one word longer and contains it (null if none is frequent). Null
    and empty texts hold no words; a null language is ``und``.
    """
    with arrow_batches(docs.sparkSession, _BATCH):
        texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(language), F.lit(UNKNOWN)), F.col(text))
        relation = saved_table(word_occurrences(texts, _bitmap(_candidate_words(texts, least))), "word-occurrences", "zstd")
        totals = relation.groupBy("lang").agg(F.sum("total").alias("n")).where("n > 0")
        known = saved_table(_frequent_words(relation, least).select(
            "name", "lang", F.array("word").alias("words"), F.array("n").alias("starts"), F.array("n").alias("ends")), "words")
        found = []
        marked = _bitmap(known)
        for length in range(2, longest + 1):
            candidates = _bitmap(_candidate_groups(relation, marked, least))
            groups = saved_table(_groups(relation, marked, candidates, least), f"phrases-{length}")
            if length < longest:
                relation = saved_table(_longer_occurrences(relation, marked, _bitmap(groups)), f"occurrences-{length}", "zstd")
            within = groups.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("part"), "n").groupBy("part").agg(F.max("n").alias("longer"))
            found.append(known.join(within, known.name == within.part, "left").drop("part"))
            first = known.select(F.col("name").alias("first"), "lang", F.col("words").alias("head"), "starts")
            last = known.select(F.col("name").alias("last"), F.element_at("words", -1).alias("tail"), "ends")
            known = saved_table(groups.join(first, "first").join(last, "last").select(
                "name", "lang", F.array_append("head", F.col("tail")).alias("words"),
                F.array_append("starts", F.col("n")).alias("starts"), F.array_append("ends", F.col("n")).alias("ends")), f"known-{length}")
            marked = _bitmap(known)
    found.append(known.withColumn("longer", F.lit(None).cast("bigint")))
    return reduce(DataFrame.unionByName, found), totals


#: The cut after ``k`` words where the two parts meet least often for their counts; the first of equals.
#: Whole decimals keep the arithmetic exact up to 38 digits.
_WEAKEST_CUT = """
array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
    'score', (cast(1000 * n as decimal(19, 0)) * cast(total as decimal(19, 0)))
             div (cast(starts[k - 1] as decimal(19, 0)) * cast(ends[size(words) - k - 1] as decimal(19, 0))),
    'k', k, 'l', starts[k - 1], 'r', ends[size(words) - k - 1])))
"""


def top_collocations(
    docs: DataFrame, language: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST, top: int = TOP
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two or more words in each language.

    A phrase that occurs ``a`` times is cut in two where that gives the lowest ``score``, the whole part of
    ``1000 * a * n / (l * r)``: ``l`` and ``r`` count its parts and ``n`` all words of the language. Phrases
    that only occur within one longer phrase are left out. Ties go to the more frequent phrase, then by
    bytes. Texts without frequent phrases give no rows.
    """
    phrases, totals = frequent_phrases(docs, language, text, longest, least)
    own = phrases.where(F.size("words") > 1).withColumn("n", F.element_at("starts", -1)).where("longer is null or longer < n")
    scored = own.join(F.broadcast(totals.withColumnRenamed("n", "total")), "lang").select(  # a row per language
        "lang", F.array_join("words", " ").alias("phrase"), "n", "total", F.expr(_WEAKEST_CUT).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")
