"""Documents packed into fixed-length training sequences with a few open windows per partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import keep
from tallyhouse.llm.tokens import encoder

PIECES = ("doc_id long, no_id boolean, document long, start long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
COLUMNS = [c.split()[0] for c in PIECES.split(", ")]
PARTITIONS_PER_MERGE = 64
MERGED = 1 << 30  # sequence numbers of merged leftovers start beyond every partition's


class OpenWindows:
    """At most ``limit`` partly filled sequences; a piece goes where it leaves the least room.

    If a piece fits nowhere, the fullest window takes as much of it as it has room for
    and is emitted, so every emitted sequence is exactly full.
    """

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.windows: list[list] = []  # [tokens held, pieces]

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Place ``(*document, start, ids, doc_tokens)``; yields the pieces of full sequences."""
        *document, start, ids, total = piece
        while ids:
            left, room = len(ids) // 4, [self.length - w[0] for w in self.windows]
            fitting = [i for i, r in enumerate(room) if r >= left]
            if fitting:
                at = min(fitting, key=room.__getitem__)
            elif len(room) < self.limit:
                self.windows.append([0, []])
                at = len(room)
            else:
                at = min(range(len(room)), key=room.__getitem__)
            window = self.windows[at]
            taken = min(left, self.length - window[0])
            window[1].append((*document, start, ids[:4 * taken], total))
            window[0] += taken
            start, ids = start + taken, ids[4 * taken:]
            if window[0] == self.length:
                yield from self.close(self.windows.pop(at))

    def close(self, window: list) -> Iterator[tuple]:
        offset = 0
        for piece in window[1]:
            yield *piece, self.next_id, offset
            offset += len(piece[-2]) // 4
        self.next_id += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
                   open_windows: int = 16) -> DataFrame:
    """Pack every document's ids, each followed by ``end_id``, into sequences.

    Returns one row per piece: its document, first token, ids (little-endian unsigned
    32-bit), sequence and offset there.  ``document`` tells rows with one doc_id apart.
    A NULL text is an empty one and packs as its end id alone.  What stays open in a
    partition is merged with that of its neighbours; the rest of a merge is cut into
    sequences whose lengths are powers of two, so nothing needs padding.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        state, rows = OpenWindows(length, open_windows, part << 32), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            full = []
            for doc_id, no_id, ids in zip(
                    batch["doc_id"], batch["no_id"], encoder(tokenizer).encode_each(batch["text"])):
                ids += end
                full += state.add((doc_id, no_id, part << 32 | rows, 0, ids, len(ids) // 4))
                rows += 1
                if len(full) >= 5000:
                    yield frame(full, part, True)
                    full = []
            yield frame(full, part, True)
        yield frame([(*p, -1, -1) for w in state.windows for p in w[1]], part, False)

    def merge(key: tuple, open_pieces: pd.DataFrame) -> pd.DataFrame:
        state, full = OpenWindows(length, 1, (MERGED + int(key[0])) << 32), []
        open_pieces = open_pieces.sort_values(["document", "start"])
        for piece in open_pieces[COLUMNS[:6]].itertuples(index=False, name=None):
            full += state.add(piece)
        for held, pieces in state.windows:  # the last one: a sequence for each binary digit
            for digit in reversed(range(held.bit_length())):
                if held >> digit & 1:
                    first, pieces = cut(pieces, 1 << digit)
                    full += state.close([1 << digit, first])
        return pd.DataFrame(full, columns=COLUMNS)

    packed = keep(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                              F.isnull("doc_id").alias("no_id"), "text")
                  .mapInPandas(pack, f"{PIECES}, part long, full boolean"), "packed")
    merged = (packed.where("not full").groupBy(F.expr(f"part div {PARTITIONS_PER_MERGE}"))
              .applyInPandas(merge, PIECES))
    return (packed.where("full").select(COLUMNS).unionByName(merged)
            .withColumn("doc_id", F.expr("if(no_id, NULL, doc_id)")).drop("no_id"))


def cut(pieces: list[tuple], tokens: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``tokens`` tokens of some pieces, and the rest."""
    first = []
    while tokens:
        *document, start, ids, total = pieces[0]
        taken = min(tokens, len(ids) // 4)
        first.append((*document, start, ids[:4 * taken], total))
        rest = [(*document, start + taken, ids[4 * taken:], total)] if ids[4 * taken:] else []
        pieces, tokens = rest + pieces[1:], tokens - taken
    return first, pieces


def frame(pieces: list[tuple], part: int, full: bool) -> pd.DataFrame:
    return pd.DataFrame(pieces, columns=COLUMNS).assign(part=part, full=full)
