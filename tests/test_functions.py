import datetime as dt
import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import casts, names, text
from tallyhouse.functions.keys import with_surrogate_key
from tallyhouse.functions.stringify import stringify_inferred


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_strict_bigint_accepts_signed_digits_and_large_values(spark):
    df = one_col(spark, ["1", "+7", "-3", "007", "9000000000", None])
    got = [r[0] for r in df.select(casts.strict_bigint("s")).collect()]
    assert got == [1, 7, -3, 7, 9000000000, None]


@pytest.mark.parametrize("bad", ["3.0", "nan", "", " 5", "9223372036854775808", "1e3"])
def test_strict_bigint_fails_the_job(spark, bad):
    df = one_col(spark, ["1", bad])
    with pytest.raises(Exception):
        df.select(casts.strict_bigint("s")).collect()


def test_strict_bigint_fails_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            one_col(spark, ["3.0"]).select(casts.strict_bigint("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_strict_double_keeps_sign_and_nearest_value(spark):
    df = one_col(spark, ["-12.50", "0.40", ".5", "1e3", None])
    got = [r[0] for r in df.select(casts.strict_double("s")).collect()]
    assert got == [-12.5, 0.4, 0.5, 1000.0, None]
    with pytest.raises(Exception):
        one_col(spark, ["12,5"]).select(casts.strict_double("s")).collect()


def test_rate_key_is_canonical_text(spark):
    df = one_col(spark, ["0.40", "0.4", ".4", "0", "0.05", "1e-5", "1e20", "12345678.5", None])
    got = [r[0] for r in df.select(casts.rate_key("s")).collect()]
    assert got == ["0.4", "0.4", "0.4", "0.0", "0.05", "0.00001", "100000000000000000000.0", "12345678.5", None]


def test_strict_date_accepts_padded_and_unpadded(spark):
    df = one_col(spark, ["2024-1-5", "2024-01-05", None])
    got = [r[0] for r in df.select(casts.strict_date("s")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None]


@pytest.mark.parametrize("bad", ["2024-02-30", "2024/01/05", "24-1-5", " 2024-01-05"])
def test_strict_date_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(casts.strict_date("s")).collect()


def test_strict_datetime_is_zoneless(spark):
    df = one_col(spark, ["2024-1-5 1:2:3", "2024-01-10 23:59:59", None])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(casts.strict_datetime("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 1, 5, 1, 2, 3), dt.datetime(2024, 1, 10, 23, 59, 59), None]


@pytest.mark.parametrize("bad", ["2024-01-05 24:00:00", "2024-01-05 10:00:00.5", "2024-02-30 10:00:00", "2024-01-05"])
def test_strict_datetime_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(casts.strict_datetime("s")).collect()


def test_validity_checks_never_fail(spark):
    df = one_col(spark, ["2024-02-30 10:00:00", "x", None, "2024-01-05 10:00:00"])
    got = [tuple(r) for r in df.select(casts.is_valid_datetime("s"), casts.is_valid_bigint("s"),
                                       casts.is_valid_double("s"), casts.is_valid_date("s")).collect()]
    assert got == [(False, False, False, False), (False, False, False, False), (True, True, True, True),
                   (True, False, False, False)]


def test_local_time_is_bangkok_wall_time_cut_to_seconds(spark):
    df = spark.createDataFrame([("2024-01-01 18:30:00.9",), ("2024-01-02 16:59:59",)], "s string")
    ts = F.to_timestamp_ntz("s")
    got = [r[0] for r in df.select(casts.local_time_text(ts)).collect()]
    assert got == ["2024-01-02 01:30:00", "2024-01-02 23:59:59"]
    cut = df.select(casts.cut_to_seconds(casts.utc_to_wall_time(ts, "Asia/Bangkok"))).first()[0]
    assert cut == dt.datetime(2024, 1, 2, 1, 30, 0)


def test_split_keeps_empty_tokens_and_literal_pipe(spark):
    df = one_col(spark, ["S||S", "M| L ", "", None])
    got = [r[0] for r in df.select(text.split_literal("s", "|")).collect()]
    assert got == [["S", "", "S"], ["M", " L "], [""], None]


def test_trim_removes_unicode_white_space_only_at_the_ends(spark):
    df = one_col(spark, ["  L\t", " X L ", "   ", "m", None])
    got = [r[0] for r in df.select(text.trim_unicode("s")).collect()]
    assert got == ["L", "X L", "", "m", None]


def test_clean_column_names():
    assert names.cleaned_names(["Invoice ID", " Unit  Price ", "Währung"]) == ["invoice_id", "unit_price", "whrung"]
    with pytest.raises(ValueError):
        names.cleaned_names(["A B", "a_b"])
    with pytest.raises(ValueError):
        names.cleaned_names(["明哲"])


def test_surrogate_keys_unique_shaped_and_deterministic(spark):
    df = spark.createDataFrame([("17", "a"), ("17", "a"), ("", "b"), (None, None)], "k string, v string")
    keyed = with_surrogate_key(df, "stores")
    rows = keyed.collect()
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == 4
    assert all(len(i) == 36 and [len(p) for p in i.split("-")] == [8, 4, 4, 4, 12] and i == i.lower() for i in ids)
    again = {r["id"] for r in with_surrogate_key(df.repartition(3), "stores").collect()}
    assert again == set(ids)
    salted = {r["id"] for r in with_surrogate_key(df, "stores", salt="r2").collect()}
    assert not salted & set(ids)


def test_stringify_inferred_rules(spark):
    # Columns of a made-up extract: zip codes, a quantity with a gap, rates, flags and notes.
    rows = [
        ("1", "01234", "1", "0.40", "true", "a \"b\", c"),
        ("2", "00501", None, "0", "false", "NA"),
        ("3", "+77", "3", "0.25", None, "x\ny"),
    ]
    df = spark.createDataFrame(rows, "id string, zip string, qty string, rate string, flag string, note string")
    got = [tuple(r) for r in stringify_inferred(df).collect()]
    assert got == [
        ("1", "1234", "1.0", "0.4", "True", "a \"b\", c"),
        ("2", "501", "nan", "0.0", "False", "nan"),
        ("3", "77", "3.0", "0.25", "nan", "x\ny"),
    ]


def test_inferred_values_with_white_space(spark):
    rows = [("7 ", " ", "1.5\t", "x"), ("007", "1", " 2", ""), ("+7", "2", "\t-0", None)]
    found = stringify_inferred(spark.createDataFrame(rows, "a string, b string, c string, d string")).collect()
    assert [tuple(r) for r in found] == [("7", " ", "1.5", "x"), ("7", "1", "2.0", "nan"), ("7", "2", "0.0", "nan")]


def test_random_doubles_print_like_python(spark):
    rng = random.Random(8)
    doubles = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(10_000)]
    doubles += [rng.choice([-1, 1]) * rng.random() * 10 ** rng.randint(-30, 30) for _ in range(10_000)]
    doubles = [d for d in doubles if math.isfinite(d)]
    rows = spark.createDataFrame([(d,) for d in doubles], "d double")
    for r in rows.select("d", casts.plain_decimal_text(rows.d).alias("text")).collect():
        expected = format(Decimal(repr(r.d)), "f")
        assert r.text == (expected if "." in expected else expected + ".0"), r.d


def test_hot_groups_are_numbered_in_chunks_exactly(spark):
    from tallyhouse.functions.keys import number_copies

    # One row repeated 25 times, another 3 times, and a unique row; chunks of 4 copies.
    rows = [("hot", 1)] * 25 + [("warm", 2)] * 3 + [("cold", None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    got = sorted((r["k"], r["_copy"]) for r in number_copies(df, copies_per_task=4).collect())
    want = sorted([("hot", i) for i in range(1, 26)] + [("warm", i) for i in range(1, 4)] + [("cold", 1)])
    assert got == want


def test_number_text_of_any_size(spark):
    rates = {"2e23": "2" + "0" * 23 + ".0", "1e30": "1" + "0" * 30 + ".0", "-0": "0.0", "0": "0.0", ".40": "0.4",
             "1e-5": "0.00001", "12345678.5": "12345678.5", "-1.5e300": "-15" + "0" * 299 + ".0", "1e7": "10000000.0",
             "1.25e-20": "0." + "0" * 19 + "125", "0.1": "0.1", "9007199254740993": "9007199254740992.0"}
    found = spark.createDataFrame([(k,) for k in rates], "v string").select("v", casts.rate_key("v").alias("k")).collect()
    assert {r.v: r.k for r in found} == rates


def test_trailing_line_break_is_not_a_number(spark):
    row = spark.createDataFrame([("12\n", "1.5\n")], "i string, d string").select(
        casts.is_valid_bigint("i").alias("i"), casts.is_valid_double("d").alias("d")).first()
    assert not row.i and not row.d


def test_inferred_integers_print_in_full(spark):
    long = "9" * 39
    df = spark.createDataFrame([(long,), ("+007",), ("-0",)], "v string")
    assert [r.v for r in stringify_inferred(df).collect()] == [long, "7", "0"]
