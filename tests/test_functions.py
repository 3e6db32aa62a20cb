"""Column functions follow JVM string and integer semantics, including edge cases."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillflow import functions as R
from rillflow.functions import decimal_text, java_split, java_trim, strict_long
from rillflow.functions.time import window_bounds
from rillflow.operators.parsing import parse_timed_words
from tests import jvm_rules as J

EDGE_STRINGS = ["a  b ", " a", "", "  ", "a  ", "\t x \r", "a😀", "人亮 x", "x\x0by\x0cz", "a,,b,"]


def _eval(spark, values, *cols):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return df.select("s", *cols).collect()


def test_whitespace_split_edges(spark):
    rows = _eval(spark, ["a  b ", " a", "", "  "], R.java_split("s", r"\s").alias("p"))
    assert [r.p for r in rows] == [["a", "", "b"], ["", "a"], [""], []]


def test_utf16_length_and_hash_of_emoji(spark):
    rows = _eval(spark, ["a😀"], R.utf16_length("s").alias("n"), R.java_hash32("s", 5).alias("h"))
    assert (rows[0].n, rows[0].h) == (3, 9330580)


def test_hash_matches_known_ids(spark):
    rows = _eval(spark, ["sensor_1", "sensor_6", "sensor_7", "sensor_10"], R.java_hash32("s", 5).alias("h"))
    assert [r.h for r in rows] == [2015607964, 2015607989, 2015607994, -1940662316]


def test_trim_keeps_no_break_space(spark):
    rows = _eval(spark, ["\t x  ", " y\n"], R.java_trim("s").alias("t"))
    assert [r.t for r in rows] == ["x  ", " y"]


@pytest.mark.parametrize("regex", [r"\s", r"\W+", ",", "_"])
def test_split_edge_strings(spark, regex):
    rows = _eval(spark, EDGE_STRINGS, R.java_split("s", regex).alias("p"))
    assert [r.p for r in rows] == [J.split(s, regex) for s in EDGE_STRINGS]


text_strategy = st.text(
    alphabet=st.sampled_from(list("ab_ ,\t\r\n\x0b\x0cé人😀 -9Z")), max_size=24
)


@settings(max_examples=30, deadline=None)
@given(st.lists(text_strategy, min_size=1, max_size=20))
def test_functions_match_jvm_rules(spark, values):
    rows = _eval(
        spark, values,
        R.java_split("s", r"\s").alias("ws"), R.java_split("s", r"\W+").alias("nw"),
        R.java_trim("s").alias("t"), R.utf16_length("s").alias("n"), R.java_hash32("s", 7).alias("h"),
    )
    for value, row in zip(values, rows):
        assert row.ws == J.split(value, r"[ \t\n\x0b\f\r]")
        assert row.nw == J.split(value, r"[^A-Za-z0-9_]+")
        assert row.t == J.trim(value)
        assert row.n == J.utf16_length(value)
        assert row.h == J.hash32(value, 7)


def test_integer_rules(spark):
    df = spark.createDataFrame([(-7,), (7,), (-3,), (None,)], "v bigint")
    rows = df.select(
        R.trunc_div("v", 3).alias("d"), R.java_rem("v", 2).alias("r"), R.parity_partition("v").alias("p")
    ).collect()
    assert [(r.d, r.r, r.p) for r in rows] == [(-2, -1, 1), (2, 1, 1), (-1, -1, 1), (None, None, None)]


def test_strict_number_parsing(spark):
    df = spark.createDataFrame([("12",), ("-4",), (" 5",), ("1.5",), ("n/a",), ("",), (None,)], "s string")
    rows = df.select(R.strict_long("s").alias("i"), R.strict_double("s").alias("d")).collect()
    assert [r.i for r in rows] == [12, -4, None, None, None, None, None]
    assert [r.d for r in rows] == [12.0, -4.0, None, 1.5, None, None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(35.8,), (25.0,), (-3.5,), (None,)], "x double")
    assert [r.t for r in df.select(R.decimal_text("x").alias("t")).collect()] == ["35.8", "25.0", "-3.5", None]


def test_hopping_window_membership(spark):
    df = spark.createDataFrame([(2000,), (3000,), (5999,)], "t bigint")
    rows = df.select(window_bounds("t", 5000, 3000).alias("w")).collect()
    assert [sorted(r.w) for r in rows] == [[0], [0, 3000], [3000]]


def test_registered_hash_equals_column_form(spark):
    from rillflow.functions.registry import register_string_hash

    name = register_string_hash(spark)
    df = spark.createDataFrame([(s,) for s in EDGE_STRINGS], "s string")
    df.createOrReplaceTempView("hash_input")
    sql = spark.sql(f"SELECT s, {name}(s) AS h FROM hash_input").collect()
    col = df.select("s", R.java_hash32("s", 5).alias("h")).collect()
    assert sorted(map(tuple, sql)) == sorted(map(tuple, col))
    assert all(r.h == J.hash32(r.s, 5) for r in sql)


def test_registered_table_function_equals_native_form(spark):
    from rillflow.functions.registry import register_split_pieces, split_pieces

    name = register_split_pieces(spark)
    ids = ["sensor_1", "a__b__", "___", "", "x😀_y"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    df.createOrReplaceTempView("udtf_input")
    sql = spark.sql(f"SELECT t.id, p.word, p.length FROM udtf_input t, LATERAL {name}(t.id, '_') p").collect()
    native = split_pieces(df, "id").select("id", "word", "length").collect()
    assert sorted(map(tuple, sql)) == sorted(map(tuple, native))
    assert sorted(map(tuple, sql)) == sorted(
        (i, w, J.utf16_length(w)) for i in ids for w in J.split(i, "_")
    )


def test_long_runs_of_separators_split_in_linear_time(spark):
    line = "a" + "\u5b57" * 20_000 + "b"
    started = time.monotonic()
    df = spark.createDataFrame([(line, " x" + " " * 20_000 + "y ")], "s string, t string")
    assert tuple(df.select(java_split("s", r"\W+"), java_trim("t")).first()) == (["a", "b"], "x" + " " * 20_000 + "y")
    assert time.monotonic() - started < 10


def test_numbers_end_where_the_text_ends_and_print_plainly(spark):
    df = spark.createDataFrame([("123\r",), ("123\n",), ("123",)], "s string")
    assert [r[0] for r in df.select(strict_long("s")).collect()] == [None, None, 123]
    numbers = spark.createDataFrame([(1e7,), (1e-4,), (35.8,), (-25.0,), (1.5e30,), (0.0,)], "x double")
    assert [r[0] for r in numbers.select(decimal_text("x")).collect()] == ["10000000.0", "0.0001", "35.8", "-25.0", "1.5E30", "0.0"]
    words = parse_timed_words(spark.createDataFrame([("w,9223372036854775807",), ("w,5\r",)], "line string"))
    assert [tuple(r) for r in words.collect()] == [("w", 2**63 - 1, None, True), ("w", None, None, False)]
