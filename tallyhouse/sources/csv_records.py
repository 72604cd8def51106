"""Records of CSV files whose quoted fields hold line breaks, found by many tasks at once.

Whether a line break ends a record depends on the number of quotes before it, back to the start of the
file.  So every split first counts its own quotes; adding those counts up, one number for each split,
tells in which state a split begins.  The splits are then read again, each knowing where its
first record starts, and how the record goes on that its last line may leave open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import bounded_broadcast

def quoted_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """(line, file, start): every line with the split that holds it, in order within a split."""
    lines = spark.read.option("lineSep", line_end).text(path)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("start"))


def by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """The batches cut where a split ends, each with whether it is the first of its split."""
    last = None
    for batch in batches:
        starts, files = batch["start"].to_numpy(zero_copy_only=False), batch["file"]
        same_file = pc.equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((starts[1:] != starts[:-1]) | ~same_file) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(starts)]):
            if end > begin:
                split = files[int(begin)].as_py(), int(starts[begin])
                yield split != last, batch.slice(begin, end - begin)
                last = split


def odd_quotes(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2 == 1


def split_states(lines: DataFrame) -> DataFrame:
    """For each split, whether it begins ``inside`` quotes, and the ``rest`` of a record left open at its end.

    A split sends one row: whether its quotes are odd in number, and its ``head``, the lines up
    to the first with an odd number, which closes a record that was open before.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split: dict = {}
        for first, batch in by_split(batches):
            if first:
                if split:
                    yield pa.RecordBatch.from_pylist([split | {"head": "\n".join(split["head"])}])
                split = {"file": batch["file"][0].as_py(), "start": batch["start"][0].as_py(),
                         "odd": False, "closed": False, "head": []}
            odd = odd_quotes(batch["line"])
            if not split["closed"]:
                split["closed"] = bool(odd.any())
                split["head"] += batch["line"][:int(odd.argmax()) + 1 if odd.any() else len(odd)].to_pylist()
            split["odd"] ^= bool(odd.sum() % 2)
        if split:
            yield pa.RecordBatch.from_pylist([split | {"head": "\n".join(split["head"])}])

    splits = lines.mapInArrow(count, "file string, start long, odd boolean, closed boolean, head string")
    along = Window.partitionBy("file").orderBy("start")
    before = along.rowsBetween(Window.unboundedPreceding, -1)

    def earlier(flag: str) -> Column:
        return F.coalesce(F.count_if(flag).over(before), F.lit(0))

    # A very long record goes on through whole splits, up to the first that closes it.
    through = Window.partitionBy("file", "closings").orderBy("start").rowsBetween(0, Window.unboundedFollowing)
    return (splits.withColumn("inside", earlier("odd") % 2 == 1).withColumn("closings", earlier("closed"))
            .withColumn("heads", F.array_join(F.collect_list("head").over(through), "\n"))
            .select("file", "start", "inside", F.lead("heads").over(along).alias("rest")))


def whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that begin in each split, without headers; the last names its split if it is left open."""
    def frame(texts: pa.Array, file: str | None = None, start: int | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([texts.cast("string"), pa.array([file] * len(texts), "string"),
                                           pa.array([start] * len(texts), "int64")], ["record", "file", "start"])

    held, split, inside, header = None, None, False, False
    for first, batch in by_split(batches):
        if first:
            if held:
                yield frame(pa.array(["\n".join(held)]), *split)
            split = batch["file"][0].as_py(), batch["start"][0].as_py()
            held, inside, header = None, batch["inside"][0].as_py(), split[1] == 0
        lines = batch["line"]
        after = (np.cumsum(odd_quotes(lines)) + inside) % 2 == 1
        begins = np.flatnonzero(~np.append(inside, after[:-1]))
        inside, found = bool(after[-1]), []
        if held:
            held += lines[:int(begins[0]) if len(begins) else len(lines)].to_pylist()
            if len(begins) or not inside:
                found, held = [pa.array(["\n".join(held)])], None
        if len(begins):
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*begins, len(lines)], "int32"), lines), "\n")
            if inside:
                held, texts = [texts[-1].as_py()], texts[:-1]
            found.append(texts.cast("string"))
        texts = pa.concat_arrays([pa.array([], "string"), *found])
        if header and len(texts):
            header, texts = False, texts[1:]
        yield frame(texts)
    if held:
        yield frame(pa.array(["\n".join(held)]), *split)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record (``record``) of the CSV files at ``path``, headers left out.

    Line breaks within quotes become ``\\n``.  The number of splits, one row each, stays cached.
    """
    first = spark.read.option("lineSep", "\n").text(path).first()
    lines = quoted_lines(spark, path, "\r\n" if first and first["value"].endswith("\r") else "\n")
    states = split_states(lines).persist()
    unknown = F.raise_error(F.lit("the file was split differently when it was read again"))
    known = lines.join(bounded_broadcast(states.select("file", "start", "inside")), ["file", "start"], "left").select(
        "line", "file", "start", F.coalesce("inside", unknown.cast("boolean")).alias("inside"))
    records = known.mapInArrow(whole_records, "record string, file string, start long")
    ended = records.join(bounded_broadcast(states.select("file", "start", "rest")), ["file", "start"], "left")
    return ended.select(F.concat_ws("\n", "record", "rest").alias("record")).where("record != ''")
