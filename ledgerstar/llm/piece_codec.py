"""SentencePiece encoding and decoding in vectorised merge rounds.

Texts are cut into words, which the model never merges across. The symbols of all words that a
worker has not seen lie in one flat numpy array. Every round finds the pair of least rank in each
word, merges its occurrences from the left in all words at once and closes the gaps, until no word
holds a pair that the model knows. Running text repeats its words, so most are looked up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
# A word is a run of letters or of other characters, with the spaces before it. No piece of a
# supported model crosses words. The class holds ASCII, Latin-1 and general punctuation and digits.
_OTHER = r"\x00-@\[-`{-\xbf\u2000-\u206f"
WORDS = re.compile(f"{SPACE}*[^{SPACE}{_OTHER}]+|{SPACE}*[{_OTHER}]+|{SPACE}+").findall
NONE = np.iinfo(np.int32).max
# Words that a worker remembers before it starts afresh, and the longest of them.
KNOWN_WORDS, KNOWN_LENGTH = 600_000, 64
# Characters merged at once, unless a single word is longer.
FLAT_CHARACTERS = 1_000_000
SLICE_ROWS = 256


@dataclass(frozen=True)
class PieceTables:
    """What a BPE model with byte fallback needs to encode and decode."""

    pair_keys: np.ndarray  # left * size + right, ascending
    pair_merged: np.ndarray
    pair_ranks: np.ndarray  # 0 merges first; pieces of equal score share a rank
    characters: np.ndarray  # code point -> id, -1 where bytes must do
    first_byte: int  # id of byte 0; the others follow
    written: list[bytes]  # id -> decoded bytes
    spaced: frozenset[int]  # ids of pieces that begin with a space
    begin: int
    end: int
    digest: str  # of the model file

    @property
    def size(self) -> int:
        return len(self.written)


def read_model(path: str) -> PieceTables:
    """The tables of a ``.model`` file. Raises for features that no part here handles."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as f:
        content = f.read()
    model.ParseFromString(content)
    kinds = proto.ModelProto.SentencePiece
    pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
    norm = model.normalizer_spec
    unsupported = {
        "not a BPE model": model.trainer_spec.model_type != proto.TrainerSpec.BPE,
        "no byte fallback": byte_ids != list(range(byte_ids[0], byte_ids[0] + 256)) if byte_ids else True,
        "user-defined or unused pieces": any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces),
        "text is normalised": bool(norm.precompiled_charsmap) or norm.remove_extra_whitespaces or not norm.escape_whitespaces,
        "no space before the first word": not norm.add_dummy_prefix or model.trainer_spec.treat_whitespace_as_suffix,
        "pieces across words": any(len(WORDS(p)) > 1 for p in pieces),
        "characters without a piece": not pieces.keys() >= set("".join(pieces)),
    }
    if any(unsupported.values()):
        raise ValueError(f"{path}: " + ", ".join(k for k, v in unsupported.items() if v))

    size = len(model.pieces)
    scores = np.array([p.score for p in model.pieces], np.float32)
    ranks = np.unique(-scores, return_inverse=True)[1]
    pairs = sorted(
        (pieces[p[:cut]] * size + pieces[p[cut:]], i)
        for p, i in pieces.items()
        for cut in range(1, len(p))
        if p[:cut] in pieces and p[cut:] in pieces
    )
    keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
    characters = np.full(0x110000, -1, np.int32)
    for p, i in pieces.items():
        if len(p) == 1:
            characters[ord(p)] = i
    written = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
    for value, i in enumerate(byte_ids):
        written[i] = bytes([value])
    written[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
    return PieceTables(
        keys.copy(), merged.astype(np.int32), ranks[merged].astype(np.int32), characters, byte_ids[0], written,
        frozenset(i for p, i in pieces.items() if p[0] == SPACE), model.trainer_spec.bos_id, model.trainer_spec.eos_id, hashlib.sha256(content).hexdigest(),
    )


def _look_up(tables: PieceTables, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged piece of each pair; the rank is ``NONE`` for pairs without a piece."""
    keys = left.astype(np.int64) * tables.size + right
    at = np.minimum(np.searchsorted(tables.pair_keys, keys), len(tables.pair_keys) - 1)
    found = tables.pair_keys[at] == keys
    return np.where(found, tables.pair_ranks[at], NONE), tables.pair_merged[at]


def _ranks_at(tables: PieceTables, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rank of the pairs that begin at the positions ``at``; a word's last symbol begins none."""
    after = np.minimum(at + 1, len(symbols) - 1)
    ranks = _look_up(tables, symbols[at], symbols[after])[0]
    return np.where((after > at) & (words[after] == words[at]), ranks, NONE)


def _in_order(tables: PieceTables, symbols: np.ndarray, words: np.ndarray, at: np.ndarray, merged: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Which merges of a round really come next. One may create a pair that merges before the
    word's other occurrences of the least pair; these then wait for the next round."""
    own = words[at]
    several = np.append(own[1:] == own[:-1], False)  # only these have merges after them
    if not several.any():
        return np.ones(len(at), bool)
    joined = np.append(False, at[1:] == at[:-1] + 2)
    before = np.where(joined, np.roll(merged, 1), symbols[at - 1])
    has_before = (at > 0) & (words[at - 1] == own)
    after = np.minimum(at + 2, len(symbols) - 1)
    has_after = (after == at + 2) & (words[after] == own)
    better = has_before & (_look_up(tables, before, merged)[0] <= best)
    better |= has_after & (_look_up(tables, merged, symbols[after])[0] <= best)
    stops = np.cumsum(better & several)
    first = np.searchsorted(own, own)  # the word's first merge
    earlier = np.append(0, stops)
    return earlier[:-1] == earlier[first]


def merge_words(tables: PieceTables, words: list[str]) -> list[bytes]:
    """The ids of each word, as little-endian unsigned 32-bit integers."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
    symbols = tables.characters[codes]
    unknown = symbols < 0
    if unknown.any():
        size = np.where(unknown, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
        spelled = np.frombuffer(codes[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)
        symbols, word, unknown = (np.repeat(x, size) for x in (symbols, word, unknown))
        symbols[unknown] = spelled.astype(np.int32) + tables.first_byte

    ranks = _ranks_at(tables, symbols, word, np.arange(len(symbols)))
    done = []
    while len(symbols):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
        unfinished = least < NONE
        if not unfinished.all():
            done.append((word[~unfinished], symbols[~unfinished]))
            symbols, word, ranks, least = (x[unfinished] for x in (symbols, word, ranks, least))
            continue
        at = np.flatnonzero(ranks == least)
        # Of pairs that overlap, the first, third and so on merge.
        new_run = np.append(True, at[1:] != at[:-1] + 1)
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
        merged = _look_up(tables, symbols[at], symbols[at + 1])[1]
        due = _in_order(tables, symbols, word, at, merged, least[at])
        at, merged = at[due], merged[due]

        symbols[at] = merged
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
        at = at - np.arange(len(at))
        touched = np.concatenate((at, at[at > 0] - 1))
        ranks[touched] = _ranks_at(tables, symbols, word, touched)

    if not done:
        return [b""] * len(words)
    word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    ids = symbols[np.argsort(word, kind="stable")].astype("<u4").tobytes()
    ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
    return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class PieceEncoder:
    """Encodes whole texts; keeps the ids of the words it has met."""

    def __init__(self, tables: PieceTables):
        self.tables = tables
        self.known: dict[str, bytes] = {}
        self.frame = [np.array([i], "<u4").tobytes() for i in (tables.begin, tables.end)]

    def _learn(self, words: list[str]) -> None:
        held, characters = [], 0
        for w in words:
            if held and characters + len(w) > FLAT_CHARACTERS:
                self.known.update(zip(held, merge_words(self.tables, held), strict=True))
                held, characters = [], 0
            held.append(w)
            characters += len(w)
        if held:
            self.known.update(zip(held, merge_words(self.tables, held), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids."""
        cut = [WORDS(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = set().union(*cut)
        self._learn(list(new))
        begin, end = self.frame
        out = [begin + b"".join(map(self.known.__getitem__, words)) + end for words in cut]
        for w in new:
            if len(w) > KNOWN_LENGTH:
                del self.known[w]
        return out


def decode_ids(tables: PieceTables, ids: bytes) -> str:
    """The text of ids. Control ids write nothing, the space before the first word is dropped
    and each byte that forms no character becomes U+FFFD."""
    numbers = np.frombuffer(ids, "<u4").tolist()
    text = b"".join(map(tables.written.__getitem__, numbers))
    if next((i for i in numbers if tables.written[i]), None) in tables.spaced:
        text = text[1:]
    parts = []
    while True:
        try:
            return "".join([*parts, text.decode()])
        except UnicodeDecodeError as e:
            parts += [text[: e.start].decode(), "�" * (e.end - e.start)]
            text = text[e.end :]


# This worker's encoder for each model, kept between tasks with its known words.
_ENCODERS: dict[str, PieceEncoder] = {}


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` holds little-endian unsigned 32-bit integers with the begin and end ids. A null text
    counts as empty and has only these two. Texts are encoded whole; repeated rows are all
    returned; other columns are left out; an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(shared.value.digest, PieceEncoder(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [None if ids is None else decode_ids(shared.value, ids) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
