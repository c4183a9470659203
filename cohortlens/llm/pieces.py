"""SentencePiece encoding and decoding by a batched Viterbi search.

A text is cut before each run of spaces, equal words are encoded once, and words of equal
length advance together: at every position the hashes of the following substrings are
looked up among the sorted piece hashes, and the best way to reach each later position is
kept with a backpointer.

For unigram models the best way has the highest sum of scores. For byte-pair models a
piece may follow another only if merging their joint characters gives just these two
pieces; exactly one piece then fits each position, and the path equals the merge result.
Characters without a piece become byte pieces, or the unknown piece if the model has none.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.llm.text import list_parts, text_slices

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)  # piece types in a model file


def _mix(code: np.ndarray) -> np.ndarray:
    x = (code.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass
class PieceModel:
    """The pieces of a model file, ready to be sent to tasks."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    merges: bool
    dummy_prefix: bool = True

    def __getstate__(self):  # tables and what was learnt about pairs are built again in each task
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file that maps text to itself (identity normalisation)."""
        from sentencepiece import sentencepiece_model_pb2 as pb
        proto = pb.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        norm, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only models with identity normalisation are supported")
        if kind not in (1, 2):
            raise ValueError("only unigram and byte-pair models are supported")
        return cls([p.piece for p in proto.pieces], np.array([p.score for p in proto.pieces]),
                   np.array([p.type for p in proto.pieces]), kind == 2, norm.add_dummy_prefix)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if self.kinds[i] in (_NORMAL, _USER)}

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sorted piece hashes, their ids, and the longest piece."""
        if any(SPACE in p.lstrip(SPACE) for p in self._ids):
            raise ValueError("a piece spans several words")
        hashes = []
        for p in self._ids:
            h = np.zeros(1, np.uint64)
            for c in _mix(_codes(p)):
                h = h * _BASE + c
            hashes.append(h[0])
        keys, ids = np.array(hashes, np.uint64), np.array(list(self._ids.values()))
        order = np.argsort(keys)
        return keys[order], ids[order], max(map(len, self._ids))

    @cached_property
    def _openings(self) -> np.ndarray:
        """A bit table of the hashes of all pieces' beginnings: most substrings end a search here."""
        seen = np.zeros(1 << 21, bool)
        for p in self._ids:
            h = np.zeros(1, np.uint64)
            for c in _mix(_codes(p)):
                h = h * _BASE + c
                seen[h >> np.uint64(43)] = True
        return seen

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of pieces already judged, one to a slot, and whether they fit."""
        return np.full(1 << 22, -1, np.int64), np.zeros(1 << 22, bool)

    @cached_property
    def _bytes(self) -> np.ndarray | None:
        found = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == _BYTE}
        return np.array([found[f"<0x{b:02X}>"] for b in range(256)]) if len(found) == 256 else None

    @cached_property
    def _unknown(self) -> int:
        return int(np.flatnonzero(self.kinds == _UNKNOWN)[0])

    @cached_property
    def _ranks(self) -> dict[str, float]:
        return {p: float(self.scores[i]) for p, i in self._ids.items()}

    def _merge(self, text: str) -> list[str]:
        """The byte-pair merge of one short text, best score first, then leftmost."""
        parts, rank = list(text), self._ranks.get
        while len(parts) > 1:
            joined = [rank(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the last one (-1: a start, -2: an unknown character)."""
        pairs = (last.astype(np.int64) + 2) * len(self.pieces) + piece
        keys, fits = self._pairs
        slot = ((pairs.astype(np.uint64) * _BASE) >> np.uint64(42)).astype(np.int64)
        out = fits[slot]
        for k in np.flatnonzero(keys[slot] != pairs).tolist():
            key, at = int(pairs[k]), slot[k]
            if keys[at] != key:
                before, now = key // len(self.pieces) - 2, self.pieces[key % len(self.pieces)]
                left = [self.pieces[before]] if before >= 0 else []
                keys[at], fits[at] = key, self._merge("".join(left) + now) == [*left, now]
            out[k] = fits[at]
        return out

    def _equal_length(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, start and id (-2: no piece) of the pieces of words given as rows of characters."""
        keys, ids, longest = self._table
        n, length = codes.shape
        mixed = _mix(codes)
        best = np.full((n, length + 1), -np.inf)
        last, size = np.full((n, length + 1), -1, np.int32), np.zeros((n, length + 1), np.int32)
        best[:, 0] = 0
        worst = self.scores.min() - 10
        for i in range(length):
            rows, h = np.arange(n), np.zeros(n, np.uint64)
            if self.merges:
                rows = np.flatnonzero(best[:, i] > -np.inf)
                h = h[rows]
            for k in range(1, min(longest, length - i) + 1):
                h = h * _BASE + mixed[rows, i + k - 1]
                if k == 1:
                    everyone = rows
                going = self._openings[h >> np.uint64(43)]
                rows, h = rows[going], h[going]
                at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                found = keys[at] == h
                hit, piece = rows[found], ids[at[found]]
                if k == 1:
                    none = np.setdiff1d(everyone, hit, assume_unique=True)
                    none = none[best[none, i] + worst > best[none, i + 1]]
                    best[none, i + 1] = best[none, i] + worst
                    last[none, i + 1], size[none, i + 1] = -2, 1
                if self.merges:
                    ok = self._fits(last[hit, i], piece)
                    hit, piece = hit[ok], piece[ok]
                    score = np.full(len(hit), float(k))
                else:
                    score = best[hit, i] + self.scores[piece]
                better = score > best[hit, i + k]
                hit = hit[better]
                best[hit, i + k], last[hit, i + k], size[hit, i + k] = \
                    score[better], piece[better], k
                if not len(rows):
                    break
        word, start, found = [], [], []
        rows, at = np.arange(n), np.full(n, length)
        while len(rows):
            piece, at = last[rows, at], at - size[rows, at]
            word.append(rows), start.append(at), found.append(piece)
            rows, at = rows[at > 0], at[at > 0]
        return tuple(map(np.concatenate, (word, start, found)))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words in turn, and where each word's ids begin and end."""
        size = np.array([len(w) for w in words])
        codes, begin = _codes("".join(words)), np.r_[0, np.cumsum(size)]
        word, start, found = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)]
        for length in np.unique(size[size > 0]).tolist():
            rows = np.flatnonzero(size == length)
            for part in np.array_split(rows, len(rows) * length // 500_000 + 1):
                w, s, p = self._equal_length(codes[begin[part][:, None] + np.arange(length)])
                word.append(part[w]), start.append(s), found.append(p)
        word, start, found = map(np.concatenate, (word, start, found))
        order = np.lexsort((start, word))
        word, start, found = word[order], start[order], found[order]
        odd = np.flatnonzero(found == -2)
        if len(odd):
            width = np.ones(len(found), int)
            spelt = [self._spell(chr(c)) for c in codes[begin[word[odd]] + start[odd]].tolist()]
            width[odd] = [len(x) for x in spelt]
            out = np.repeat(found, width)
            out[np.repeat(found == -2, width)] = [i for x in spelt for i in x]
            word, found = np.repeat(word, width), out
        return found, np.searchsorted(word, np.arange(len(words) + 1))

    def _spell(self, char: str) -> list[int]:
        if self._bytes is None:
            return [self._unknown]
        return self._bytes[np.frombuffer(char.encode(), np.uint8)].tolist()

    def encode(self, text: pa.StringArray) -> pa.ListArray:
        """The piece ids of each text; an empty text has none."""
        tokens, doc = list_parts(pc.split_pattern(text, " "))
        some = pc.binary_length(text).to_numpy(zero_copy_only=False)[doc] > 0
        tokens, doc = tokens.filter(pa.array(some)), doc[some]
        if not len(tokens):
            return pa.array([[]] * len(text), pa.list_(pa.int32()))
        first = np.r_[True, doc[1:] != doc[:-1]]
        full = pc.binary_length(tokens).to_numpy(zero_copy_only=False) > 0
        # runs of spaces leave empty tokens; they and the next word form one word
        opens = np.flatnonzero(first | np.r_[False, full[:-1]])
        closes = np.r_[opens[1:], len(tokens)]
        spaces = closes - opens - (0 if self.dummy_prefix else first[opens])
        words = pc.binary_join_element_wise(
            pc.binary_repeat(pa.scalar(SPACE), pa.array(spaces)), tokens.take(pa.array(closes - 1)),
            "").dictionary_encode()
        ids, at = self._words(words.dictionary.to_pylist())
        code = words.indices.to_numpy()
        size = at[code + 1] - at[code]
        ends = np.cumsum(size)
        flat = ids[np.repeat(at[code] - (ends - size), size) + np.arange(ends[-1])]
        total = np.bincount(doc[opens], size, len(text)).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(total)].astype(np.int32)),
                                        pa.array(flat.astype(np.int32)))

    @cached_property
    def _surfaces(self) -> pa.Array:
        spell = {_BYTE: lambda p: bytes([int(p[3:5], 16)]), _CONTROL: lambda p: b"",
                 _UNKNOWN: lambda p: " ⁇ ".encode()}
        return pa.array([spell.get(k, lambda p: p.replace(SPACE, " ").encode())(p)
                         for p, k in zip(self.pieces, self.kinds.tolist())], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of piece ids; bytes that are no UTF-8 become U+FFFD."""
        parts = pa.ListArray.from_arrays(ids.offsets, self._surfaces.take(ids.values))
        joined = pc.binary_join(parts, b"")
        if self.dummy_prefix:
            spaced = pc.starts_with(joined, b" ")
            joined = pc.if_else(spaced, pc.binary_slice(joined, 1, 2 ** 31 - 1), joined)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode(errors="replace") for x in joined.to_pylist()], pa.string())


def _encoder(model: PieceModel) -> Callable:
    def run(batches):
        for batch, text in text_slices(batches):
            ids = model.encode(text)
            back = pc.equal(model.decode(ids), text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.list_value_length(ids), ids, back],
                ["doc_id", "n_tokens", "token_ids", "lossless"])
    return run


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, n_tokens, token_ids, lossless`` for every row of ``documents``.

    ``lossless`` tells whether decoding the ids gives the text back; it is false only where
    a text holds the model's own space sign. NULL and empty texts have no tokens. Only
    ``doc_id`` and ``text`` are read.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _encoder(model), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                         "n_tokens int, token_ids array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, text`` from the ``doc_id, token_ids`` of :func:`encode_documents`."""
    def run(batches):
        for batch in batches:
            ids = batch.column("token_ids").cast(pa.list_(pa.int32()))
            ids = pc.if_else(pc.is_valid(ids), ids, pa.scalar([], ids.type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), model.decode(ids)],
                                             ["doc_id", "text"])
    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
