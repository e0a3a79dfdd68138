"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only how many pieces have each length matters to a packing, so the plan is made on that
histogram: at most one entry per length up to the sequence length, whatever the corpus
size. The plan states, for ranges of same-length pieces, where they go; Spark numbers the
pieces of each length and looks their places up.

First Martello and Toth's dominance reduction closes sequences that no packing can better
(a piece with the largest partner that fits, where every other choice of partners could be
swapped for it without loss). What is left is packed best-fit, longest pieces first.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .staging import checkpointed, kept_in_worker

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: New words after which a worker forgets those it hasn't met since the last time.
_CACHE_WORDS = 1 << 17
#: Bytes of the longest words that are encoded together with others.
_LONG_WORD = 256


class WordEncoder:
    """Token ids by a ``tokenizers`` file that drops white space and never joins words.

    Arrow parts texts into words, and each different word is encoded once and remembered as
    little-endian bytes. New words are encoded together by ``tiktoken``, several times faster
    than one by one, from the same merges in the same order. The ids are those of the whole text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        split, model = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], rules["model"]
        self._tokenize = Tokenizer.from_file(path).model.tokenize
        # White space parts words whether or not it is made blanks first; line ends are to stay.
        rules["normalizer"]["normalizers"] = [n for n in rules["normalizer"]["normalizers"] if n["type"] != "Replace"]
        self._normalize = Tokenizer.from_str(json.dumps(rules)).normalizer.normalize_str
        self._pieces = regex.compile("\r|" + split.replace(r"\s", r"\p{White_Space}")).findall
        self._visible = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._merge, self._ids = self._merger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._between = model["vocab"][self._visible("\r")[0][0] + model["end_of_word_suffix"]]
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _merger(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str) -> tuple[tiktoken.Encoding, np.ndarray]:
        """An encoding of pieces that each end with a line end, and the id of each of its tokens."""
        letters = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 64)]))  # all bytes of UTF-8
        byte = dict(zip(self._visible(letters)[0][0], letters.encode()))
        # The end of a piece belongs to its last letter before anything is merged.
        tokens = [*(c + suffix for c in byte), *byte, *(a + b for a, b in merges)]
        ranks, ids = {b"\n": len(tokens)}, np.zeros(len(tokens) + 1, "<u4")
        for rank, token in enumerate(tokens):
            own = token.removesuffix(suffix)
            if byte.keys() >= set(own) and token != "\u010a":
                ranks[bytes(map(byte.__getitem__, own)) + b"\n" * (own != token)] = rank
                ids[rank] = vocabulary[token]
        return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}), ids

    def _encode_long(self, word: str) -> bytes:
        """Ids of a word for which merging in turn would take too long."""
        pieces = self._pieces(self._normalize(word))
        return np.array([t.id for p in pieces for t in self._tokenize(self._visible(p)[0][0])], "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        known = self._words
        known.update((w, self._encode_long(w.decode())) for w in words if len(w) > _LONG_WORD)
        words = [w for w in words if len(w) <= _LONG_WORD]
        if not words:
            return
        text = b"\r".join(words).decode()
        pieces = self._pieces((text if text.isascii() else self._normalize(text)) + "\r")
        ids = self._ids[self._merge.encode_to_numpy("\n".join(pieces) + "\n", disallowed_special=())]
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * np.flatnonzero(ids == self._between)).tolist()):
            known[word] = data[start:end]
            start = end + 4

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        coded = split.values.dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self._words) > _CACHE_WORDS:
            self._older, self._words = self._words, {}
        known, older = self._words, self._older
        new = []
        for word in words:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                else:
                    new.append(word)
        self._learn(new)
        ids = pa.array(list(map(known.__getitem__, words)), pa.large_binary()).take(coded.indices)
        # The ids of all words lie side by side; a text's are those from its first word to the next text's.
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1)[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]

    def encode(self, text: bytes | None) -> bytes:
        """Ids of one UTF-8 text."""
        return self.encode_all(pa.array([text], pa.binary()).cast(pa.string()))[0]


def token_pieces(
    docs: DataFrame, id: str, text: str, tokenizer: str, longest: int = SEQUENCE_TOKENS, end: int = END_TOKEN
) -> DataFrame:
    """``(id, piece, start, length, ids)``: the tokens of each row's text and ``end``, cut
    into pieces of ``longest`` only where they are more. A null or empty text is ``end`` alone.
    ``ids`` holds little-endian unsigned 32-bit numbers."""
    schema = f"id {docs.schema[id].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(WordEncoder, tokenizer)  # later tasks find its words
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part, rows = batch.slice(at, 1024), []
                for i, ids in enumerate(encoder.encode_all(part.column(1))):
                    ids += last
                    for k in range(0, len(ids), 4 * longest):
                        cut = ids[k : k + 4 * longest]
                        rows.append((i, k // (4 * longest), k // 4, len(cut) // 4, cut))
                own, *rest = zip(*rows)
                arrays = [part.column(0).take(pa.array(own))]
                arrays += [pa.array(v, t) for v, t in zip(rest, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "piece", "start", "length", "ids"])

    return docs.select(id, text).mapInArrow(run, schema).withColumnRenamed("id", id)


class Placement(NamedTuple):
    """Where pieces number ``first_rank`` and on of one length go: ``each`` to a sequence,
    side by side from ``offset``, in ``sequences`` sequences from ``first_sequence``."""

    length: int
    first_rank: int
    each: int
    sequences: int
    first_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Places for ``counts[length]`` pieces of each length, at most ``capacity`` long."""
    left = Counter({k: n for k, n in counts.items() if n})
    used: Counter[int] = Counter()
    plan: list[Placement] = []
    sequences = 0

    def put(length: int, each: int, bins: int, first: int, offset: int) -> None:
        plan.append(Placement(length, used[length], each, bins, first, offset))
        used[length] += each * bins
        left[length] -= each * bins

    for together, times in _dominant_sets(left, capacity):
        offset = 0
        for length in together:
            put(length, 1, times, sequences, offset)
            offset += length
        sequences += times

    # Best fit: sequences with the same room left are kept as ranges, not one by one.
    rooms: list[int] = []
    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def keep(room: int, first: int, bins: int) -> None:
        if room and bins:
            if not open_bins[room]:
                insort(rooms, room)
            open_bins[room].append((first, bins))

    for length in sorted(left, reverse=True):
        while left[length] > 0:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, bins = open_bins[room].pop()
                if not open_bins[room]:
                    rooms.pop(at)
            else:
                room, first, bins = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += bins
            each = min(room // length, left[length])
            filled = min(bins, left[length] // each)
            put(length, each, filled, first, capacity - room)
            keep(room - each * length, first, filled)
            keep(room, first + filled, bins - filled)
    return plan


def _dominant_sets(left: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths, and how often each is closed, that some best packing contains.
    ``left`` isn't changed."""
    count = Counter(left)
    lengths = sorted(count)
    found = []

    def take(*together: int) -> None:
        need = Counter(together)
        times = min(count[k] // n for k, n in need.items())
        found.append((together, times))
        for k, n in need.items():
            count[k] -= n * times
            if not count[k]:
                lengths.pop(bisect_left(lengths, k))

    def least(n: int) -> int:
        """Sum of the ``n`` shortest pieces left, or more than fits if there are fewer."""
        total = 0
        for k in lengths:
            take_now = min(n, count[k])
            total, n = total + take_now * k, n - take_now
            if not n:
                return total
        return capacity + 1

    for longest in sorted(count, reverse=True):
        while count[longest]:
            room = capacity - longest
            count[longest] -= 1  # its partners are sought among the others
            at = bisect_right(lengths, room) - 1
            while at >= 0 and not count[lengths[at]]:
                at -= 1
            partner = lengths[at] if at >= 0 else 0
            alone, pair = not partner, partner == room or least(2) > room
            count[longest] += 1
            if alone:
                take(longest)
            elif pair and (partner != longest or count[longest] > 1):
                take(longest, partner)
            else:
                break
    return found


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` tokens
    filled without gaps. ``length`` must be 1 to ``capacity``; columns of the two new names
    are replaced. No pieces give no rows."""
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    at = kept.index(length)
    numbered = pieces.select(*kept, F.lit(0).alias("_part"), F.lit(0).cast("bigint").alias("_nth"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within this partition."""
        seen: Counter[int] = Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            nth = []
            for k in batch.column(at).to_pylist():
                nth.append(seen[k])
                seen[k] += 1
            columns = [*batch.columns[:-2], pa.array([part] * len(nth), pa.int32()), pa.array(nth, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    numbered = checkpointed(numbered.mapInArrow(number, numbered.schema))
    per_part = checkpointed(numbered.groupBy(F.col(length).alias("_length"), F.col("_part").alias("_p")).agg(F.count("*").alias("_n")))
    counts = {r[0]: r[1] for r in per_part.groupBy("_length").agg(F.sum("_n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    plan = plan_packing(counts, capacity)
    spark = pieces.sparkSession
    places = spark.createDataFrame(
        plan, "_for bigint, _first bigint, _each bigint, _bins bigint, _sequence bigint, _from bigint")
    before = Window.partitionBy("_length").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_length", "_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = numbered.join(
        offsets, (F.col(length) == F.col("_length")) & (F.col("_part") == F.col("_p"))
    ).withColumn("_rank", F.col("_nth") + F.col("_before"))
    step = F.col("_rank") - F.col("_first")
    # The plan has a few entries per length at most, so its size is bounded by the capacity.
    return ranked.join(
        F.broadcast(places),
        (F.col(length) == F.col("_for")) & (step >= 0) & (step < F.col("_each") * F.col("_bins")),
    ).select(
        *kept,
        (F.col("_sequence") + F.floor(step / F.col("_each"))).alias("sequence_id"),
        (F.col("_from") + step % F.col("_each") * F.col(length)).alias("offset"),
    )
