"""Greedy word-piece counts in linear time, without building the pieces.

The vocabulary is a trie over bytes.  Where a word cannot go on from a node, the node's
failure link leads to the node of what remains once the longest matches are taken off,
and a precomputed count says how many pieces those were.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = 256  # follows a word's last byte
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
MAX_WORDS = 500_000


class PieceAutomaton:
    """``pieces`` are sequences of symbols: bytes, and `WORD_END` in pieces that end a word."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.children: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    ends[len(self.children)] = False
                    self.children.append({})
                node = self.children[node][symbol]
            ends[node] = node > 0
        self.failure: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.children[parent].items():
                queue.append(node)
                if ends[node]:
                    self.failure[node], self.popped[node] = 0, 1
                else:
                    at, popped = self.step(self.failure[parent], symbol, self.popped[parent])
                    self.failure[node], self.popped[node] = at, popped

    def step(self, at: int | None, symbol: int, popped: int) -> tuple[int | None, int]:
        """Follow failure links from ``at`` until one goes on with the symbol."""
        while at is not None and symbol not in self.children[at]:
            popped += self.popped[at]
            at = self.failure[at]
        return (None if at is None else self.children[at][symbol]), popped

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1 if the vocabulary cannot spell it (it is one unknown piece)."""
        node: int | None = 0
        total = 0
        for symbol in (*word, WORD_END):
            node, total = self.step(node, symbol, total)
            if node is None:
                return 1
        while node:
            total += self.popped[node]
            node = self.failure[node]
        return total if node == 0 else 1


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary file whose word-final pieces end in ``</w>``.

    Such files write a byte as its own character if that is printable in Latin-1, and the
    others in turn as the characters from U+0100.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [tuple(byte_of[c] for c in piece.removesuffix("</w>"))
            + (WORD_END,) * piece.endswith("</w>")
            for piece in vocabulary if not piece.startswith("<|")]


@lru_cache(maxsize=2)
def automaton(path: str) -> tuple[PieceAutomaton, dict[str, tuple[int, int]]]:
    return PieceAutomaton(read_pieces(path)), {}


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's words and greedy word pieces: doc_id, n_words, n_pieces.

    Texts are lower-cased and composed (NFC).  NULL and empty texts have no words;
    repeated rows are counted each.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, known = automaton(vocabulary)
        for batch in batches:
            totals = []
            for text in batch["text"]:
                words = total = 0
                for chunk in (text or "").split(" "):
                    if (counts := known.get(chunk)) is None:
                        found = WORDS.findall(unicodedata.normalize("NFC", chunk).lower())
                        counts = len(found), sum(pieces.count(w.encode()) for w in found)
                        if len(known) > MAX_WORDS:
                            known.clear()
                        if len(chunk) <= 64:
                            known[chunk] = counts
                    words, total = words + counts[0], total + counts[1]
                totals.append((words, total))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "no_id": batch["no_id"],
                "n_words": [w for w, _ in totals], "n_pieces": [t for _, t in totals]})

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                       F.isnull("doc_id").alias("no_id"), "text")
    return (rows.mapInPandas(count, "doc_id long, no_id boolean, n_words long, n_pieces long")
            .withColumn("doc_id", F.expr("if(no_id, NULL, doc_id)")).drop("no_id"))
