"""Quoted line breaks read by many tasks, against the reader that parses each file whole."""

import csv
import random

import pytest

from tallyhouse.sources.csv import read_csv_strings
from tallyhouse.sources.csv_records import read_records


@pytest.fixture(params=[150, 900, 20_000])
def small_splits(spark, request):
    """Files are split every so many bytes, so that records and quotes straddle splits."""
    settings = {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield request.param
    for key in settings:
        spark.conf.unset(key)


def write(path, rows, line_end):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_equals_the_whole_file_read(spark, tmp_path, small_splits, line_end):
    rng = random.Random(small_splits)
    pieces = ["a", "é", '"', ",", "b c", line_end, f"{line_end}{line_end}", '""', " ", '",', "x" * 40]
    rows = [[str(n), "".join(rng.choices(pieces, k=rng.randint(0, 12))), "".join(rng.choices(pieces[:5], k=3)), ""]
            for n in range(400)]
    rows[200][1] = line_end.join("y" * 50 for _ in range(60))  # one record through many splits
    rows[-1][1] = f"no{line_end}end"
    for part in range(2):
        write(tmp_path / f"{part}.csv", [["id", "long text", "c`d", "none"], *rows[part::2]], line_end)
    whole = read_csv_strings(spark, str(tmp_path), multi_line=True)
    split = read_csv_strings(spark, str(tmp_path))
    assert split.columns == whole.columns == ["id", "long text", "c`d", "none"]
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert split.count() == 400
    assert small_splits > 1000 or read_records(spark, str(tmp_path)).rdd.getNumPartitions() > 8


def test_header_alone_and_line_breaks_in_it(spark, tmp_path):
    write(tmp_path / "a.csv", [["id", "two\nlines"]], "\n")
    assert read_csv_strings(spark, str(tmp_path)).count() == 0
    write(tmp_path / "a.csv", [["id", "two\nlines"], ["1", "x\ny"], ["2", ""]], "\n")
    found = read_csv_strings(spark, str(tmp_path))
    assert found.columns == ["id", "two\nlines"] and sorted(map(tuple, found.collect())) == [("1", "x\ny"), ("2", None)]
