"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The model file compiles into a transducer: the normaliser (spaces become a mark, one stands before the text), an arc for
every piece, and arcs of byte pieces for characters without a piece. A text composed with it gives a lattice, and the
path of least weight is the encoding. In unigram models an arc weighs its negative score. In merge (BPE) models a path
is valid if merging any two neighbours' text gives just these two pieces; valid arcs weigh nothing, others infinitely
much, and exactly one path of finite weight is left.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.llm.words import bound_batches, text_slices, with_texts

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
MERGES = 2
#: Parts of up to this many characters are searched together and remembered.
SHORT = 64
CODE_BITS = 21
NO_CHARACTER = (1 << CODE_BITS) - 1


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    place = 0

    def varint() -> int:
        nonlocal place
        value = shift = 0
        while True:
            byte = data[place]
            place += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while place < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = varint() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, data[place : place + size]
            place += size


class PieceTransducer(dict):
    """Encoder and decoder compiled from the bytes of a SentencePiece model file.

    As a dictionary it holds the paths of short parts met before, as the bytes of 32-bit ids. It starts over when it has
    ``memo`` of them.
    """

    def __init__(self, model: bytes, memo: int = 500_000):
        self.ids: dict[str, int] = {}
        self.weights: list[float] = []
        self.bytes: dict[int, int] = {}
        self.output: list[bytes] = []
        normaliser, kind, self.unknown = {}, 1, 0
        for field, value in _fields(model):
            if field == 1:
                parts = dict(_fields(value))
                piece, sort = parts[1].decode(), parts.get(3, NORMAL)
                if sort in (NORMAL, USER_DEFINED):
                    self.ids[piece] = len(self.weights)
                elif sort == BYTE:
                    self.bytes[int(piece[3:-1], 16)] = len(self.weights)
                elif sort == UNKNOWN:
                    self.unknown = len(self.weights)
                self.output.append(
                    piece.replace(SPACE, " ").encode() if sort in (NORMAL, USER_DEFINED) else bytes([int(piece[3:-1], 16)]) if sort == BYTE else b""
                )
                self.weights.append(-struct.unpack("<f", parts[2])[0] if 2 in parts else 0.0)
            elif field == 2:
                kind = dict(_fields(value)).get(3, 1)
            elif field == 3:
                normaliser = dict(_fields(value))
        if normaliser.get(2) or normaliser.get(4, 1):
            raise ValueError("the model's normaliser changes characters or drops spaces; only lossless ones are supported")
        self.prefix = SPACE if normaliser.get(3, 1) else ""
        self.merges = kind == MERGES
        self.starts = {piece[:stop]: False for piece in self.ids for stop in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        self.fallback = max(self.weights) + 10
        # No piece crosses from a word into a space, or holds a line feed: then texts fall into independent parts there.
        whole = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece, re.S) for piece in self.ids)
        self.cut = not whole
        self.parts = re.compile(".+" if whole else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", re.S)
        self.costs = {piece: self.weights[number] for piece, number in self.ids.items()}
        self.histories: dict[str, list[tuple[float, str, str]]] = {}
        self.most = memo
        self._compile_arcs()

    def _compile_arcs(self) -> None:
        """The pieces as a trie in arrays: the node that a node and a character lead to, and the piece that ends at a node."""
        self.names = dict(map(reversed, self.ids.items()))
        nodes = {start: node for node, start in enumerate(["", *self.starts])}
        steps = sorted((nodes[start[:-1]] << CODE_BITS | ord(start[-1]), node) for start, node in nodes.items() if start)
        last = np.iinfo(np.int64).max
        self.step_keys, self.step_nodes = np.array([*steps, (last, 0)], np.int64).T.copy()
        self.node_pieces = np.array([self.ids.get(start, -1) for start in nodes])
        self.pair_keys, self.pair_joins = np.array([last]), np.array([False])

    def _follow(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The next nodes, -1 where no piece goes on."""
        keys = nodes << CODE_BITS | characters
        places = np.searchsorted(self.step_keys, keys)
        return np.where(self.step_keys[places] == keys, self.step_nodes[places], -1)

    def _name(self, number: int) -> str:
        """The text of a piece number; characters without a piece are numbered after all pieces."""
        return self.names[number] if number < len(self.weights) else chr(number - len(self.weights))

    def _all_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_joins`` for arrays of piece numbers; -1 on the left is the start of a part."""
        keys = (left + 1) << 32 | right
        new = np.unique(keys[self.pair_keys[np.searchsorted(self.pair_keys, keys)] != keys])
        if len(new):
            joins = [key >> 32 == 0 or self._joins(self._name((key >> 32) - 1), self._name(key & 0xFFFFFFFF)) for key in new.tolist()]
            places = np.searchsorted(self.pair_keys, new)
            self.pair_keys, self.pair_joins = np.insert(self.pair_keys, places, new), np.insert(self.pair_joins, places, joins)
        return self.pair_joins[np.searchsorted(self.pair_keys, keys)]

    def learn(self, parts: Iterable[str]) -> None:
        """Search the paths of all new short parts of a merge model together, one character further in every step.

        The beginning of a part has exactly one path of finite weight too. So each place needs only the piece that its path
        ends with, and an arc extends the path if it joins that piece.
        """
        if len(self) >= self.most:
            self.clear()
        if len(self.pair_keys) >= self.most:
            self.pair_keys, self.pair_joins = self.pair_keys[-1:], self.pair_joins[-1:]
        new = sorted((part for part in set(parts).difference(self) if 0 < len(part) <= SHORT), key=len, reverse=True)
        if not new or not self.merges:
            return
        lengths = np.array(list(map(len, new)))
        stops = np.cumsum(lengths + 1) - 1
        starts = stops - lengths
        text = np.frombuffer(("\0".join(new) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        text[stops] = NO_CHARACTER
        first = self._follow(np.zeros_like(text), text)
        single = np.where((first >= 0) & (self.node_pieces[first] >= 0), self.node_pieces[first], len(self.weights) + text)
        ending, origin = np.full(len(text), -2), np.zeros(len(text), np.int64)
        ending[starts] = -1
        for step in range(lengths[0]):
            places = starts[: np.searchsorted(-lengths, -step)] + step
            places = places[ending[places] > -2]
            arcs = [(places, places + 1, single[places])]
            places, nodes, size = places[first[places] >= 0], first[places[first[places] >= 0]], 1
            while len(places):
                nodes = self._follow(nodes, text[places + size])
                places, nodes, size = places[nodes >= 0], nodes[nodes >= 0], size + 1
                whole = self.node_pieces[nodes] >= 0
                arcs.append((places[whole], places[whole] + size, self.node_pieces[nodes[whole]]))
            begin, end, piece = map(np.concatenate, zip(*arcs, strict=True))
            joins = self._all_join(ending[begin], piece)
            ending[end[joins]], origin[end[joins]] = piece[joins], begin[joins]
        used, places = np.zeros(len(text), bool), stops
        while len(places):
            used[places] = True
            places = origin[places]
            places = places[ending[places] >= 0]
        found = ending[used]
        edges = np.concatenate(([0], np.cumsum(used)[stops]))
        spelled = np.maximum.reduceat(found, edges[:-1]) >= len(self.weights)
        ids, edges = found.astype(np.int32).tobytes(), (edges * 4).tolist()
        for part, begin, end, bare in zip(new, edges, edges[1:], spelled.tolist(), strict=False):
            path = ids[begin:end]
            self[part] = self._ids(map(self._name, np.frombuffer(path, np.int32).tolist())) if bare else path

    def _history(self, text: str) -> list[tuple[float, str, str]]:
        """How a piece's characters merge, least weight first and leftmost among equals: before every merge its weight and
        the first and last part, then the same for the whole piece. Empty if the characters don't merge into one."""
        known = self.histories.get(text)
        if known is None:
            parts, known = list(text), []
            while len(parts) > 1:
                weight, k = min((self.costs.get(a + b, math.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if weight == math.inf:
                    break
                known.append((weight, parts[0], parts[-1]))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            known = self.histories[text] = [*known, (math.inf, text, text)] if len(parts) == 1 else []
        return known

    def _joins(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their text is merged: at no time is the merge across their border
        the next one."""
        if not left:
            return True
        before, after = self._history(left), self._history(right)
        if not before or not after:
            return False
        i = j = 0
        while True:
            (weight_before, _, a), (weight_after, b, _) = before[i], after[j]
            across = self.costs.get(a + b, math.inf)
            if across < weight_before and across <= weight_after:
                return False
            if weight_before == weight_after == math.inf:
                return True
            if weight_before <= weight_after:
                i += 1
            else:
                j += 1

    def _arcs(self, text: str, place: int) -> list[tuple[int, str]]:
        """Pieces that start at a place, by their ends; a character without a piece is one."""
        arcs, known = [] if text[place] in self.ids else [(place + 1, text[place])], self.starts.get
        for stop in range(place + 1, len(text) + 1):
            whole = known(piece := text[place:stop])
            if whole:
                arcs.append((stop, piece))
            elif whole is None:
                break
        return arcs

    def _merge_path(self, text: str) -> list[str]:
        """The one path of finite weight, found depth first with the longest arcs first."""
        path, choices, dead = [""], [self._arcs(text, 0)], set()
        while True:
            if not choices[-1]:
                choices.pop()
                dead.add((sum(map(len, path)), path.pop()))
                continue
            stop, piece = choices[-1].pop()
            if (stop, piece) in dead or not self._joins(path[-1], piece):
                continue
            path.append(piece)
            if stop == len(text):
                return path[1:]
            choices.append(self._arcs(text, stop))

    def _weighted_path(self, text: str) -> list[str]:
        """The path of least weight, place by place."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(math.inf, 0, "")] * len(text)
        for place in range(len(text)):
            for stop, piece in self._arcs(text, place):
                weight = best[place][0] + (self.weights[self.ids[piece]] if piece in self.ids else self.fallback)
                if weight < best[stop][0]:
                    best[stop] = (weight, place, piece)
        place, path = len(text), []
        while place:
            _, place, piece = best[place]
            path.append(piece)
        return path[::-1]

    def _ids(self, pieces: Iterable[str]) -> bytes:
        """Ids of the pieces of a path; a character without a piece is spelled in bytes."""
        found: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend([self.bytes[byte] for byte in piece.encode()] if self.bytes else [self.unknown])
        return np.array(found, np.int32).tobytes()

    def __missing__(self, part: str) -> bytes:
        path = self._ids(self._merge_path(part) if self.merges else self._weighted_path(part)) if part else b""
        if len(part) <= SHORT:
            self[part] = path
        return path

    def _parts(self, text: str) -> list[str]:
        """The marked text, cut where no piece crosses."""
        if not text:
            return []
        if self.cut and "  " not in text and SPACE not in text and text[0] != " ":
            marked = text.replace(" ", f" {SPACE}").replace("\n", " \n ")
            return (self.prefix + marked).split(" ")
        return self.parts.findall(self.prefix + text.replace(" ", SPACE))

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Token ids of every text; null for null."""
        parts = [None if text is None else self._parts(text) for text in texts]
        self.learn(part for some in parts if some for part in some)
        return [None if some is None else np.frombuffer(b"".join(map(self.__getitem__, some)), np.int32) for some in parts]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model file, kept by a worker process for its next tasks."""
    return PieceTransducer(model)


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", token_column: str = "tokens") -> DataFrame:
    """Add the token ids of every whole text (null for a null text, none for an empty one). ``model`` is the content of a
    SentencePiece model file. A column of the result's name is replaced; the others stay as they are."""
    names = [name for name in docs.columns if name != token_column]
    bound_batches(docs.sparkSession)
    packed = docs.select(F.struct(*names).alias("row"))
    schema = T.StructType([packed.schema["row"], T.StructField(token_column, T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            for part in text_slices(with_texts(batch, text_column), "text", 1 << 20):
                found = transducer.encode(part.column("text").to_pylist())
                yield pa.record_batch({"row": part.column("row"), token_column: pa.array(found, pa.list_(pa.int32()))})

    return packed.mapInArrow(encode, schema).select("row.*", token_column)


def decode_tokens(docs: DataFrame, model: bytes, token_column: str = "tokens", text_column: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for (null for null). It equals the encoded text, unless that held the model's own
    space mark. A column of the result's name is replaced; the others stay as they are."""
    names = [name for name in docs.columns if name != text_column]
    packed = docs.select(F.struct(*names).alias("row"))
    schema = T.StructType([packed.schema["row"], T.StructField(text_column, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            rows = batch.column("row")
            tokens = rows.field(token_column)
            for start in range(0, batch.num_rows, 500):
                found = [None if ids is None else transducer.decode(ids) for ids in tokens[start : start + 500].to_pylist()]
                yield pa.record_batch({"row": rows[start : start + 500], text_column: pa.array(found, pa.string())})

    return packed.mapInArrow(decode, schema).select("row.*", text_column)
