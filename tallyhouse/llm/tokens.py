"""Token ids of whole texts, with repeated words encoded once per Python worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress
from struct import pack

MAX_WORDS = 1_000_000
CHARACTERS_AT_ONCE = 1 << 22
LONG_WORD = 64

# How the two public vocabularies cut words of ASCII and Western European letters into pieces.
# Contractions and special tokens, which have rules of their own, are left to the library.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[{LETTERS}0-9 \n!\"#$%&()*+,./:;=>?@\\[\\\\\\]^_`{{|}}~-]*")
LOWERED_PIECES = re.compile(f"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9 \n]+")
SPACED_PIECES = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[^{LETTERS}0-9 \n]+|[ \n]+(?![^ \n])|[ \n]+")
LOWERED_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: 256 + n for n, byte in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


def piece_rules(path: str) -> tuple[re.Pattern | None, bool]:
    """How a vocabulary file cuts plain words, and whether it lowers them; None if that is not known."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    cut, normal = settings["pre_tokenizer"] or {}, settings["normalizer"]
    steps = [step["type"] for step in (normal or {}).get("normalizers", [])]
    if normal is None and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]:
        return SPACED_PIECES, False
    cuts = cut.get("pretokenizers", [])
    if steps == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"] \
            and cuts[0]["pattern"] == {"Regex": LOWERED_SPLIT}:
        return LOWERED_PIECES, True
    return None, False


class WordCachingEncoder:
    """Encodes texts with a ``tokenizers`` file; remembers at most `MAX_WORDS` words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cut, self.lower = piece_rules(path)
        self.known: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Both public vocabularies always split before a space that stands between a word and
        another, so a text's ids are those of its first word and of each later one with its
        space.  A text with more white space after a space is encoded whole.
        """
        known = self.known
        if len(known) > MAX_WORDS:
            known.clear()
        words = [text.split(" ") for text in texts]
        firsts = self.ids([w.pop(0) for w in words])
        new = list(set().union(*words).difference(known))
        known.update(zip(new, self.word_ids([f" {word}" for word in new])))
        for word in new:
            if not word or word[0].isspace():
                known[word] = None  # so that joining fails
        out = []
        for text, first, rest in zip(texts, firsts, words):
            try:
                out.append(first + b"".join(map(known.__getitem__, rest)))
            except TypeError:
                out += self.ids([text])
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
        return out

    def ids(self, texts: list[str]) -> list[bytes]:
        found = (encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        return [pack(f"<{len(ids)}I", *ids) for ids in found]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """`ids` of single words; pieces of plain ones go straight to the vocabulary's merges.

        That skips the library's general normalizing and splitting, which take longer than the merges.
        """
        if self.cut is None:
            return self.ids(words)
        if len(self.pieces) > MAX_WORDS:
            self.pieces.clear()
        plain = [len(word) <= LONG_WORD and PLAIN.fullmatch(word) is not None for word in words]
        cuts = [self.cut.findall(word.lower() if self.lower else word) for word in compress(words, plain)]
        pieces = self.pieces
        pieces.update((piece, self.piece_ids(piece)) for piece in set().union(*cuts).difference(pieces))
        of_plain = (b"".join(map(pieces.__getitem__, cut)) for cut in cuts)
        others = iter(self.ids([word for word, known in zip(words, plain) if not known]))
        return [next(of_plain) if known else next(others) for known in plain]

    def piece_ids(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isalpha()):
            piece = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [token.id for token in self.model.tokenize(piece)]
        return pack(f"<{len(ids)}I", *ids)

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of one text after another, `CHARACTERS_AT_ONCE` encoded together; None is empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= CHARACTERS_AT_ONCE:
                yield from self.encode(held)
                held, size = [], 0
        yield from self.encode(held)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordCachingEncoder:
    return WordCachingEncoder(path)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
