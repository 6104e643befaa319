"""Byte-pair encoding as a finite-state transducer, and streaming decoding.

The merge ranks are compiled into a transducer that reads a piece byte by byte
and emits a token as soon as every way to go on agrees on it. Short pieces run
through it side by side, a long one by itself.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import GOLDEN, text_or_empty, tokenizer_file
from roadlake.sources.tables import read_table

#: How a text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, which is what \s means in the split pattern.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A piece never goes on from a character into white space, so these stretches can be encoded separately.
STRETCH = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


def load_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes pieces by ``ranks`` in one pass over their bytes.

    A hypothesis is the last whole token and the begun token after it. A state
    holds every hypothesis that the bytes so far allow. Two tokens may stand
    side by side only if merging their bytes gives the two back, so at each
    byte exactly one token can end; the state names it. Tokens are emitted once
    all hypotheses of the state lead back to them, at the latest at the end of
    the piece.

    ``encode`` makes and keeps states when they are first reached, which pays in
    a long piece. ``encode_all`` moves the hypotheses of many pieces on by one
    byte at a time, so that a new word costs no more than a known one.
    """

    MOST_MOVES = 400_000
    #: In longer pieces, tokens are emitted every so many bytes.
    WINDOW = 4096
    #: Pieces of more bytes are encoded one by one.
    LONG = 256
    #: Follows each piece where many lie side by side; no token goes on with it.
    END = 256

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int, int]]] = {}
        self.neighbours: dict[int, bool] = {}
        #: Begun tokens are nodes of a trie, from 0; whole[node] is the token that ends there.
        self.child: dict[int, int] = {}
        self.whole, self.depth = [-1], [0]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if (following := self.child.get(node << 8 | byte)) is None:
                    following = self.child[node << 8 | byte] = len(self.whole)
                    self.whole.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = following
            self.whole[node] = rank
        self._reset()
        #: The same trie as arrays. Most nodes have one way on, kept as node and byte; those with more have a row, others row 0.
        steps, nodes = np.fromiter(self.child, np.int64, len(self.child)), np.fromiter(self.child.values(), np.int32, len(self.child))
        parents, ways = steps >> 8, np.bincount(steps >> 8, minlength=len(self.whole))
        lone = ways[parents] == 1
        self.only = np.zeros(len(self.whole), np.int32)
        self.only[parents[lone]] = nodes[lone] << 8 | steps[lone] & 0xFF
        self.row = np.where(ways > 1, np.cumsum(ways > 1), 0).astype(np.int32)
        self.following = np.zeros((self.row.max() + 1, self.END + 1), np.int32)
        self.following[self.row[parents[~lone]], steps[~lone] & 0xFF] = nodes[~lone]
        self.goes_on = ways > 0
        self.whole_at = np.array(self.whole, np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.sizes[list(self.lengths)] = list(self.lengths.values())
        #: Pairs of tokens looked up lately, each in the place its hash names, with the answer in the lowest bit.
        self.pairs = np.full(1 << 20, -1, np.int64)

    def _reset(self) -> None:
        start = ((len(self.ranks) << 32),)
        self.numbers, self.states, self.ending, self.moves = {start: 0}, [start], [-1], {}

    def merged(self, text: bytes, below: int | None = None) -> list[bytes]:
        """Parts of a short text after merging its lowest-ranked pair again and again, while it ranks under ``below``."""
        parts, none = [text[k:k + 1] for k in range(len(text))], len(self.ranks) if below is None else below
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, none), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= none:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """Parts at the first (0) or last (-1) place of ``token`` while it is merged: part, rank that makes it, rank that ends it."""
        if (known := self.edges.get((token, side))) is None:
            rank = self.ranks[token]
            known = [(token, rank if len(token) > 1 else -1, len(self.ranks))]
            if len(token) > 1:
                (part, made, _), *earlier = self._edge(self.merged(token, rank)[side], side)
                known += [(part, made, rank), *earlier]
            self.edges[token, side] = known
        return known

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether no merge joins the last part of one token with the first of the next before both are done.

        Of equal ranks the pair further left is merged first.
        """
        if before == len(self.ranks):  # nothing stands before
            return True
        if (known := self.neighbours.get(before << 32 | token)) is None:
            known = True
            for a, made_a, end_a in self._edge(self.tokens[before], -1):
                for b, made_b, end_b in self._edge(self.tokens[token], 0):
                    if made_a < end_b and made_b < end_a and self.ranks.get(a + b, end_a) < end_a and self.ranks[a + b] <= end_b:
                        known = False
            if len(self.neighbours) > self.MOST_MOVES:
                self.neighbours.clear()
            self.neighbours[before << 32 | token] = known
        return known

    def _move(self, number: int, byte: int) -> int:
        grown, ended = [], -1
        for hypothesis in self.states[number]:
            node = self.child.get((hypothesis & 0xFFFFFFFF) << 8 | byte)
            if node is not None:
                before = hypothesis >> 32
                grown.append(before << 32 | node)
                if ended < 0 <= self.whole[node] and self._may_follow(before, self.whole[node]):
                    ended = self.whole[node]
        grown.append(ended << 32)
        state = tuple(grown)
        if (following := self.numbers.get(state)) is None:
            following = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.ending.append(ended)
        self.moves[number << 8 | byte] = following
        return following

    def _back(self, passed: list[int], place: int) -> list[int]:
        """Tokens that lead up to ``place``, given the state after each byte."""
        found, ending, lengths = [], self.ending, self.lengths
        while place:
            found.append(token := ending[passed[place - 1]])
            place -= lengths[token]
        found.reverse()
        return found

    def encode(self, piece: bytes) -> list[int]:
        if len(self.moves) > self.MOST_MOVES:
            self._reset()
        state, out, passed, find = 0, [], [], self.moves.get
        for start in range(0, len(piece), self.WINDOW):
            if passed:
                paths = [self._back(passed, len(passed) - self.depth[h & 0xFFFFFFFF]) for h in self.states[state]]
                shared = 0
                while all(len(path) > shared and path[shared] == paths[0][shared] for path in paths):
                    shared += 1
                out += paths[0][:shared]
                passed = passed[sum(self.lengths[token] for token in paths[0][:shared]):]
            for byte in piece[start:start + self.WINDOW]:
                # No move leads back to the first state, so 0 is never found.
                state = find(state << 8 | byte) or self._move(state, byte)
                passed.append(state)
        return out + self._back(passed, len(passed))

    def _follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """``_may_follow`` of many pairs."""
        pairs = before.astype(np.int64) << 32 | tokens
        places = (pairs.view(np.uint64) * GOLDEN >> np.uint64(44)).view(np.int64)
        found = self.pairs[places]
        new = np.flatnonzero(found >> 1 != pairs)
        if len(new):
            distinct, which = np.unique(pairs[new], return_inverse=True)
            answers = np.array([self._may_follow(pair >> 32, pair & 0xFFFFFFFF) for pair in distinct.tolist()], np.int64)
            self.pairs[places[new]] = found[new] = (distinct << 1 | answers)[which]
        return found & 1 == 1

    def encode_all(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many there are up to the end of each piece."""
        column = pa.array(pieces, pa.large_string())
        borders = np.frombuffer(column.buffers()[1], np.int64)[:len(pieces) + 1]
        lengths = np.diff(borders)
        ends = borders[1:] + np.arange(len(pieces))
        starts = ends - lengths
        text = np.full(borders[-1] + len(pieces), self.END, np.int16)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.frombuffer(column.buffers()[2], np.uint8)[:borders[-1]]
        emitted = np.full(len(text), -1, np.int32)  # each id stands where its token starts

        for k in np.flatnonzero(lengths > self.LONG):
            ids = np.array(self.encode(pieces[k].encode()), np.int32)
            emitted[starts[k] + np.cumsum(self.sizes[ids]) - self.sizes[ids]] = ids

        short = lengths <= self.LONG
        ending = np.full(len(text), -1, np.int32)
        # A hypothesis: the place of the next byte, the last whole token, and the node of the begun one.
        place = starts[short]
        before, node = np.full(len(place), len(self.ranks), np.int32), np.zeros(len(place), np.int32)
        while len(place):
            byte, only = text[place], self.only[node]
            node = self.following[self.row[node], byte] + (only >> 8) * (only & 0xFF == byte)
            alive = np.flatnonzero(node)
            node, place, before = node[alive], place[alive], before[alive]
            whole = self.whole_at[node]
            ended = np.flatnonzero(whole >= 0)
            ended = ended[self._follow(before[ended], whole[ended])]
            ending[place[ended]] = whole[ended]
            begun = np.flatnonzero(self.goes_on[node])
            place = np.concatenate([place[begun], place[ended]]) + 1
            before = np.concatenate([before[begun], whole[ended]])
            node = np.concatenate([node[begun], np.zeros(len(ended), np.int32)])

        place, start = ends[short], starts[short]
        while len(place):
            tokens = ending[place - 1]
            if tokens.min() < 0:
                raise KeyError("a byte that no token has")
            place = place - self.sizes[tokens]
            emitted[place] = tokens
            rest = np.flatnonzero(place > start)
            place, start = place[rest], start[rest]
        there = emitted >= 0
        return emitted[there], np.cumsum(there)[ends]


class StretchCache(dict):
    """Token ids, as little-endian 32-bit bytes, of stretches of text seen lately."""

    MOST = 300_000
    #: New stretches are looked for, and encoded together, in so many at once.
    TOGETHER = 100_000

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        super().__init__()
        self.encode = encode

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        if len(self) > self.MOST:
            self.clear()
        if new := list(set(chain.from_iterable(texts)).difference(self)):
            self.update(zip(new, self.encode(new), strict=True))
        return [b"".join(map(self.__getitem__, stretches)) for stretches in texts]

    def all_ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        waiting, size = [], 0
        for stretches in map(STRETCH.findall, texts):
            if size + len(stretches) > self.TOGETHER:
                yield from self._joined(waiting)
                waiting, size = [], 0
            if len(stretches) > self.TOGETHER:
                parts = (stretches[k:k + self.TOGETHER] for k in range(0, len(stretches), self.TOGETHER))
                yield b"".join(self._joined([part])[0] for part in parts)
            else:
                waiting.append(stretches)
                size += len(stretches)
        yield from self._joined(waiting)

    def ids(self, text: str) -> bytes:
        return next(self.all_ids([text]))


class StreamingDecoder:
    """Turns token ids into text as they come; bytes of an unfinished character wait for the next call."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        #: The token of each id in its place; null where no token has that id.
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens, default=-1) + 1)], pa.large_binary())
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: pa.Array | Iterable[int]) -> str:
        found = self.tokens.take(ids if isinstance(ids, pa.Array) else pa.array(ids, pa.int64()))
        if found.null_count:
            raise KeyError("an id that no token has")
        # The values of an Arrow array lie side by side, so they are joined already.
        joined = found.buffers()[2]
        return self.characters.decode(joined.to_pybytes() if len(found) else b"")

    def finish(self) -> str:
        """What is left, with a broken character as U+FFFD; the decoder can then start anew."""
        text = self.characters.decode(b"", final=True)
        self.characters.reset()
        return text


@cache
def _stretch_encoder(ranks_file: str) -> StretchCache:
    """One encoder for all tasks of a Python worker, so that later tasks find its states and stretches."""
    transducer, split = Transducer(load_ranks(ranks_file)), regex.compile(SPLIT_PATTERN)

    def encode(stretches: list[str]) -> list[bytes]:
        pieces = [split.findall(stretch) for stretch in stretches]
        ids, ends = transducer.encode_all(list(chain.from_iterable(pieces)))
        borders = [0, *(4 * ends[np.cumsum([len(p) for p in pieces]) - 1]).tolist()]
        packed = ids.astype("<i4").tobytes()
        return [packed[a:b] for a, b in pairwise(borders)]

    return StretchCache(encode)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) of every row's whole text. A null or empty text has no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = _stretch_encoder(ranks_file)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                ids = list(stretches.all_ids(part.column("text").to_pylist()))
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)], ["doc_id", "ids"])

    return text_or_empty(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids spell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamingDecoder(load_ranks(ranks_file))
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                texts = []
                for ids in part.column("ids"):
                    values = ids.values
                    steps = [decoder.feed(values[k:k + 65536]) for k in range(0, len(values), 65536)]
                    texts.append("".join([*steps, decoder.finish()]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    ranks_file = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks_file), ranks_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
