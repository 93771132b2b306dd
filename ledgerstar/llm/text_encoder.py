"""Fast, exact encoding of long texts with a tokenizer of the ``tokenizers`` library.

Both supported kinds of tokenizer treat a text's space-separated pieces independently, so
each worker encodes a piece once and looks it up afterwards; running text repeats its words
so often that this is many times faster than encoding every text anew. Where a piece could
depend on its neighbours (runs of white space), the whole text goes through the library.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
import struct
from collections.abc import Callable, Iterable

# Pieces a worker remembers before it starts afresh; bounds its memory to about 20 MB. Most new
# pieces are rare and never come again, so remembering more of them saves little time.
MAX_PIECES = 100_000


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file; a few MB, whatever the corpus."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_digest(tokenizer_json: str) -> str:
    return hashlib.sha256(tokenizer_json.encode()).hexdigest()


def to_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _piece_rule(config: dict) -> str:
    """How texts may be cut for this tokenizer: ``spaced`` (byte level, a space belongs to the
    word after it), ``words`` (white space is dropped) or ``whole`` (no cut is known safe)."""
    pre, norm = config.get("pre_tokenizer") or {}, config.get("normalizer")
    plain_specials = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config.get("added_tokens", []))
    if config["model"]["type"] != "BPE" or not plain_specials or config.get("truncation") or config.get("padding"):
        return "whole"
    if pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space") and norm is None:
        return "spaced"
    steps = pre.get("pretokenizers", [])
    norms = {n["type"] for n in (norm or {}).get("normalizers", [])}
    drops_space = steps and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    if drops_space and r"[^\s\p{L}\p{N}]+" in steps[0]["pattern"].get("Regex", "") and norms <= {"NFC", "Lowercase", "Replace"}:
        return "words"
    return "whole"


class TextEncoder:
    """Encodes texts to ids (``value=to_bytes``) or to token counts (``value=len``)."""

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task owns one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.rule = _piece_rule(json.loads(tokenizer_json))
        self.value = value
        self.known: dict[str, object] = {}
        self.tails: dict[str, object] = {}
        # Accented Latin letters as both kinds of tokenizer write them, by their bytes.
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        accented = [chr(c) for c in range(0x80, 0x100) if chr(c).isalpha()]
        self.accented = str.maketrans({c: alphabet.pre_tokenize_str(c)[0][0] for c in accented})

    def _encode(self, texts: list[str]) -> list[object]:
        return [self.value(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, texts: list[str]) -> list[object]:
        """As :meth:`_encode`, but plain ASCII words skip the library's text preparation, which
        leaves them as they are (the byte-level alphabet only writes a space as a letter)."""
        found: dict[str, object] = {}
        for t in texts:
            word = t[1:] if t[:1] == " " else t
            if word.isascii() and word.isalpha():
                found[t] = self.value([x.id for x in self.model.tokenize("\u0120" + word if word is not t else word)])
        rest = [t for t in texts if t not in found]
        found.update(zip(rest, self._encode(rest), strict=True))
        return [found[t] for t in texts]

    def _cut(self, text: str) -> list[str]:
        """Pieces of ``text``. Under ``spaced`` a piece is marked by its first character:
        a newline that belongs to it, or a space for the start of the text (a later piece
        holds no space)."""
        if self.rule == "words":
            return text.replace("\n", " ").split(" ")
        pieces = text.replace("\n", " \n").split(" ")
        pieces[0] = " " + pieces[0]
        return pieces

    def _piece_text(self, piece: str) -> str | None:
        """What the library encodes for a piece; None if its neighbours matter."""
        if self.rule == "words":
            return piece
        if piece == " ":
            return ""
        if not piece or piece[-1].isspace():
            return None
        if piece[0] == " ":
            return piece[1:]
        return piece if piece[0] == "\n" else " " + piece

    def _core(self, piece: str) -> tuple[str, str]:
        """A piece as a word and the punctuation after it. Both kinds of tokenizer always part
        letters from punctuation, so few new pieces need the library."""
        if "<" in piece or "\u0130" in piece:  # could hold a special token; lower-cased, it ends in a mark
            return piece, ""
        word = piece.rstrip(string.punctuation)
        if not word[-1:].isalpha():
            word = piece
        tail = piece[len(word) :]
        return (word.lower() if self.rule == "words" and word.isascii() else word), tail

    def _learn_words(self, new: set[str]) -> set[str]:
        """Encode the new pieces that are one Latin word, with or without punctuation after it,
        and return the others. Nearly all new pieces are such words, and the library's text
        preparation would only change their case: the model can take them as they are."""
        lower, start = self.rule == "words", "" if self.rule == "words" else "\u0120"
        tokenize, value, others, tails = self.model.tokenize, self.value, set(), {}
        for piece in new:
            word = piece.rstrip(string.punctuation)
            if not word.isalpha() or not (word.isascii() or max(word) <= "\u00ff"):
                others.add(piece)
                continue
            if len(word) < len(piece):
                tails[piece] = piece[len(word) :]
            word = word.lower() if lower else word
            word = word if word.isascii() else word.translate(self.accented)
            self.known[piece] = value([x.id for x in tokenize(start + word)])
        unseen = list(set(tails.values()).difference(self.tails))
        self.tails.update(zip(unseen, self._encode(unseen), strict=True))
        for piece, tail in tails.items():
            self.known[piece] += self.tails[tail]
        return others

    def _learn(self, new: set[str]) -> None:
        new = self._learn_words(new)
        cores = {p: self._core(p) for p in new}
        wanted = {core for core, _ in cores.values()}.difference(self.known)
        texts = {p: self._piece_text(p) for p in wanted}
        self.known.update((p, None) for p, t in texts.items() if t is None)
        safe = [p for p, t in texts.items() if t is not None]
        self.known.update(zip(safe, self._encode_pieces([texts[p] for p in safe]), strict=True))
        tails = list({tail for _, tail in cores.values()}.difference(self.tails))
        self.tails.update(zip(tails, self._encode(tails), strict=True))
        for piece, (core, tail) in cores.items():
            if piece != core:
                self.known[piece] = self.known[core] + self.tails[tail]

    def encode(self, texts: Iterable[str], join: Callable[[Iterable], object]) -> list[object]:
        """``join`` of the piece values of each text (``sum`` or ``b"".join``)."""
        texts = list(texts)
        if self.rule == "whole":
            return self._encode(texts)
        cut = [self._cut(t) for t in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > MAX_PIECES:
            self.known, self.tails = {}, {}
            new = set().union(*cut)
        self._learn(new)
        out = []
        for text, pieces in zip(texts, cut, strict=True):
            try:
                out.append(join(map(self.known.__getitem__, pieces)))
            except TypeError:  # a None: some piece depends on its neighbours
                out.append(self._encode([text])[0])
        return out


_ENCODERS: dict[tuple[str, str], TextEncoder] = {}


def encoder(tokenizer_json: str, value: Callable[[list[int]], object]) -> TextEncoder:
    """This worker's encoder for a tokenizer; kept between tasks with its known pieces."""
    key = (tokenizer_digest(tokenizer_json), value.__name__)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer_json, value)
    return _ENCODERS[key]
