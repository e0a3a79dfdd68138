"""Byte-level BPE encoding and streaming decoding.

Texts are parted into pieces, and each new piece is encoded once. Short ones are merged side by
side, as rows of a matrix: each step joins the pair of lowest rank in every row. That takes the
square of a piece's length, so long ones go through a finite-state transducer.

The encoding of each prefix of a piece ends in one certain token, and a row of tokens is the
encoding of its bytes if and only if each two neighbours are the encoding of theirs. A state
of the transducer holds the starts from which a token may still grow and the token before
each; reading a byte yields the token in which the prefix so far ends. A token is emitted
once every start leads back to it; as tokens have a longest length, so has this lookahead.
States and transitions are worked out when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Parts a text into pieces that are encoded one by one: contractions, then words, numbers
#: and signs with a blank before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: States, transitions and pieces that a task remembers.
_CACHE_STATES = 1 << 17
_CACHE_PIECES = 1 << 19
#: Longest pieces, in bytes, that are merged side by side, and characters of text that give these pieces.
_SHORT = 32
_BATCH = 1 << 19
#: Bytes of a long piece after which tokens that are certain are emitted.
_WINDOW = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``<base64> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Key of a token's rank in the trie of tokens; bytes are the other keys.
_RANK = -1


class _State:
    """``open``: for each start from which a token may still grow, the token before it and the
    trie node reached since. ``next``: per byte, the last token of the prefix that it ends, and
    the state after it."""

    __slots__ = ("open", "next")

    def __init__(self, open_: tuple):
        self.open = open_
        self.next: dict[int, tuple[int, _State]] = {}


class Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._nodes: list[dict[int, int]] = [{}]
        for token, rank in ranks.items():
            at = 0
            for byte in token:
                if byte not in self._nodes[at]:
                    self._nodes[at][byte] = len(self._nodes)
                    self._nodes.append({})
                at = self._nodes[at][byte]
            self._nodes[at][_RANK] = rank
        # In the pattern, white space is what Unicode calls so.
        self._split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self._pairs: dict[tuple[int, int], bool] = {}
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._pieces: dict[str, bytes] = {}
        # Each two tokens that make a third, as one number, with the token they make. An unused
        # number, higher than all tokens, stands for none.
        self._none = none = max(self._bytes) + 1
        merges = sorted(
            (ranks[token[:i]] * (none + 1) + ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self._merges = np.array([*merges, (np.iinfo(np.int64).max, none)], np.int64).T.copy()
        self._letters = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self._first = _State(((_RANK, 0),))
        self._states = {self._first.open: self._first}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token``, None for a single byte."""
        if token not in self._parts:
            data = self._bytes[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                _, i = min((self._ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._parts[token] = (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        return self._parts[token]

    def _follows(self, a: int, b: int) -> bool:
        """Whether token ``b`` may come after ``a``: whether no merge ever joins them.

        Merges happen in the order of rank. Going back in time, the symbols on the two sides of
        the border are taken apart, the later merge first; while two symbols face each other,
        they would have merged if their own merge came before the next one on either side.
        """
        left, right, until = a, b, len(self._bytes)
        while True:
            if self._ranks.get(self._bytes[left] + self._bytes[right], until) < until:
                return False
            parts, others = self._halves(left), self._halves(right)
            if parts and (not others or left > right):
                until, left = left, parts[1]
            elif others:
                # Of equal merges the left one comes first, here that across the border.
                until, right = right + 1, others[0]
            else:
                return True

    def _read(self, state: _State, byte: int) -> tuple[int, _State]:
        nodes, pairs, still, last = self._nodes, self._pairs, [], None
        for before, node in state.open:
            child = nodes[node].get(byte)
            if child is None:
                continue
            below = nodes[child]
            token = below.get(_RANK)
            if token is None:
                still.append((before, child))
                continue
            if last is None:
                fits = before == _RANK or pairs.get((before, token))
                if fits is None:
                    fits = pairs[before, token] = self._follows(before, token)
                if fits:
                    last = token
            if len(below) > 1:
                still.append((before, child))
        still.append((last, 0))
        key = tuple(still)
        following = self._states.get(key)
        if following is None:
            following = self._states[key] = _State(key)
        step = state.next[byte] = (last, following)
        return step

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        if len(self._states) > _CACHE_STATES:
            self._forget()
        if len(self._pairs) > _CACHE_PIECES:
            self._pairs.clear()
        state, ends, out, done = self._first, [], [], 0
        for at in range(0, len(piece), _WINDOW):
            if at:
                done = self._emit(ends, done, self._agreed(ends, done, len(state.open)), out)
            for byte in piece[at : at + _WINDOW]:
                last, state = state.next.get(byte) or self._read(state, byte)
                ends.append(last)
        self._emit(ends, done, len(ends), out)
        return out

    def _agreed(self, ends: list[int], done: int, starts: int) -> int:
        """A token boundary that whatever follows leaves as it is: the nearest one that all of
        the last positions, as far back as a growing token can start, lead to."""
        longest = max(self._sizes.values()) if starts > 1 else 0
        reach = set(range(max(done, len(ends) - longest), len(ends) + 1))
        while len(reach) > 1:
            last = max(reach)
            reach.remove(last)
            reach.add(max(done, last - self._sizes[ends[last - 1]]))
        return reach.pop()

    def _emit(self, ends: list[int], done: int, to: int, out: list[int]) -> int:
        """Append the tokens from position ``done`` to ``to``, found from the last one back."""
        tokens, at = [], to
        while at > done:
            tokens.append(ends[at - 1])
            at -= self._sizes[tokens[-1]]
        out.extend(reversed(tokens))
        return to

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that ``left`` and ``right`` merge into."""
        pairs, made = self._merges
        pair = left.astype(np.int64) * (self._none + 1) + right
        at = np.searchsorted(pairs, pair)
        return np.where(pairs[at] == pair, made[at], self._none).astype(np.int32)

    def _encode_equally_long(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that all have the same length."""
        size = len(pieces[0])
        # A column on either side stays without a token, so that every token has two neighbours.
        tokens = np.full((len(pieces), size + 2), self._none, np.int32)
        tokens[:, 1:-1] = self._letters[np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, size)]
        made = self._made_of(tokens[:, :-1], tokens[:, 1:])
        encoded, left, columns = tokens.copy(), np.arange(len(pieces)), np.arange(size + 2)
        while len(left):
            at = made.argmin(axis=1)  # the first of equal ones
            lowest = made[np.arange(len(left)), at]
            more = lowest < self._none
            encoded[left[~more]] = tokens[~more]
            left, tokens, made, at, lowest = left[more], tokens[more], made[more], at[more], lowest[more]
            rows = np.arange(len(left))
            kept = np.minimum(columns + (columns > at[:, None]), size + 1)
            tokens = np.take_along_axis(tokens, kept, axis=1)
            made = np.take_along_axis(made, np.minimum(kept[:, :-1], size), axis=1)
            tokens[rows, at] = lowest
            made[rows, at - 1] = self._made_of(tokens[rows, at - 1], lowest)
            made[rows, at] = self._made_of(lowest, tokens[rows, at + 1])
        ends = 4 * (encoded != self._none).sum(axis=1)
        data, width = encoded[:, 1:].tobytes(), 4 * (size + 1)
        return [data[at : at + end] for at, end in zip(range(0, len(data), width), ends.tolist())]

    def _learn(self, pieces: Iterable[str]) -> None:
        alike: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if len(data) > _SHORT or data in self._ranks:
                self._pieces[piece] = array("i", self.encode_piece(data)).tobytes()
            else:
                alike[len(data)].append((piece, data))
        for group in alike.values():
            names, data = zip(*group)
            self._pieces.update(zip(names, self._encode_equally_long(data)))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as 32-bit numbers in the machine's byte order."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._split(text))
            size += len(text)
            if size >= _BATCH:
                yield from self._encode_split(waiting)
                waiting, size = [], 0
        yield from self._encode_split(waiting)

    def _encode_split(self, texts: list[list[str]]) -> list[bytes]:
        known = self._pieces
        if len(known) > _CACHE_PIECES:
            known.clear()
        self._learn(set().union(*texts).difference(known))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in texts]

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


class Decoder:
    """Turns a stream of ids into text as it comes.

    A token may end within a character. The bytes still open (three at most) are the state;
    what a token yields in a state, and the state it leaves, are remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._steps: dict[bytes, dict[int, tuple[str, bytes]]] = {b"": {}}
        self._whole: dict[int, str] = {}  # tokens of whole characters

    def _read(self, pending: bytes, token: int) -> tuple[str, bytes]:
        self._utf8.setstate((pending, 0))
        text = self._utf8.decode(self._bytes[token])
        step = self._steps[pending][token] = (text, self._utf8.getstate()[0])
        self._steps.setdefault(step[1], {})
        return step

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """The text that each id completes; at the end, a sign for bytes that never became a
        character."""
        pending = b""
        for token in ids:
            text, pending = self._steps[pending].get(token) or self._read(pending, token)
            yield text
        if pending:
            yield "\ufffd"

    def decode(self, ids: Sequence[int]) -> str:
        try:
            return "".join(map(self._whole.__getitem__, ids))
        except KeyError:  # a token that is new or ends within a character
            text = "".join(self.stream(ids))
            self._whole.update((t, step[0]) for t in set(ids) if not (step := self._steps[b""].get(t, ("", b"?")))[1])
            return text


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later ones find its states."""
    return Encoder(read_ranks(ranks_path))


@lru_cache(maxsize=1)
def _decoder(ranks_path: str) -> Decoder:
    return Decoder(read_ranks(ranks_path))


def _map_column(docs: DataFrame, column: str, name: str, kind: T.DataType, make) -> DataFrame:
    """``docs`` with ``column`` replaced by ``name``; ``make()`` gives a task its function from
    one Arrow array to another."""
    kept = [c for c in docs.columns if c not in (column, name)]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], change(part.column(len(kept)))], names=schema.names)

    return docs.select(*kept, column).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, text: str, ranks_path: str, name: str = "ids") -> DataFrame:
    """``docs`` with column ``text`` replaced by its token ids ``name`` (array<int>). A null text
    is encoded like an empty one: no ids."""

    def make():
        encoder = _encoder(ranks_path)

        def change(texts: pa.Array) -> pa.Array:
            encoded = list(encoder.encode_all(t.as_py() or "" for t in texts))
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "i4")))

        return change

    return _map_column(docs, text, name, T.ArrayType(T.IntegerType()), make)


def decode_ids(docs: DataFrame, ids: str, ranks_path: str, name: str = "text") -> DataFrame:
    """``docs`` with the token ids ``ids`` replaced by the text ``name`` that they stand for. Null
    and empty ids are an empty text; bytes that aren't UTF-8 become U+FFFD."""

    def make():
        decoder = _decoder(ranks_path)

        def change(rows: pa.Array) -> pa.Array:
            lists = ([] if not r.is_valid else r.values.to_numpy().tolist() for r in rows)
            return pa.array(map(decoder.decode, lists), pa.string())

        return change

    return _map_column(docs, ids, name, T.StringType(), make)
