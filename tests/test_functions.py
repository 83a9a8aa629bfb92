"""Column functions: integer parsing, wrapping, splitting, payloads, wire codecs."""

from __future__ import annotations

import math
import struct

from pyspark.sql import functions as F

from tidelog.functions import numbers, payloads, text, wire

# Every key, sale, click and reading below is made up for the tests.


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_int32_rules(spark):
    cases = {
        "123": 123, "0123": 123, "+123": 123, "-123": -123, "007": 7, "-0": 0,
        "2147483647": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, "99999999999": None, " 12 ": None, "12 ": None,
        "123\n": None, "1.5": None, "1e3": None, "1_000": None, "0x1F": None,
        "abc": None, "": None, None: None, "１２３": None, "١٢٣": None,
    }
    rows = _one_col(spark, list(cases)).select("v", numbers.parse_int32("v").alias("n"),
                                                numbers.int32_error("v").alias("e")).collect()
    for r in rows:
        assert r.n == cases[r.v], r
        assert (r.e is None) == (cases[r.v] is not None), r


def test_wrap_and_wrapped_sum(spark):
    df = spark.createDataFrame([(2147483647,), (1,), (2147483647,), (-5,)], "n int")
    assert df.select(numbers.wrap_int32(F.col("n").cast("bigint") * 2).alias("x")).first().x == -2
    total = df.agg(numbers.wrapped_sum_int32("n").alias("t")).first().t
    exact = 2147483647 + 1 + 2147483647 - 5
    assert total == (exact + 2**31) % 2**32 - 2**31


def test_split_rules(spark):
    df = _one_col(spark, [" a  b ", "", " ", "a,,b,", "a b", None])
    rows = df.select(
        "v",
        text.split_keep_all("v").alias("keep"),
        text.split_drop_trailing("v").alias("trim"),
        text.split_keep_all("v", ",").alias("comma"),
    ).collect()
    got = {r.v: r for r in rows}
    assert got[" a  b "].keep == ["", "a", "", "b", ""]
    assert got[" a  b "].trim == ["", "a", "", "b"]
    assert got[""].trim == [""]
    assert got[" "].trim == []
    assert got["a,,b,"].comma == ["a", "", "b", ""]
    assert got[None].keep is None


def test_lower_full_mapping(spark):
    # Final sigma and the dotted capital I follow the full Unicode mapping.
    df = _one_col(spark, ["ΟΔΟΣ", "İ", "Beta"])
    got = [r.l for r in df.select(text.lower_text("v").alias("l")).collect()]
    assert got == ["οδος", "i̇", "beta"]


def test_record_line(spark):
    df = spark.createDataFrame([(None, "x"), ("k", None), ("a b", "1\t2")], "k string, v string")
    lines = [r.l for r in df.select(text.record_line("k", "v").alias("l")).collect()]
    assert lines == ["key=null, value=x", "key=k, value=null", "key=a b, value=1\t2"]


SALES_CASES = {
    # value: (tombstone, country, amount, bad)
    None: (True, None, None, False),
    "": (True, None, None, False),
    "null": (True, None, None, False),
    " null ": (True, None, None, False),
    "{}": (False, "", 0.0, False),
    '{"country":"a\\x"}': (False, None, None, True),
    '{"country":"a\tb"}': (False, None, None, True),
    '{"country":"a\\u0062"}': (False, "ab", 0.0, False),
    '{"coun\\u0074ry":"x"}': (False, "x", 0.0, False),
    '{"country":"a","coun\\u0074ry":"b"}': (False, "b", 0.0, False),
    '{"\\u0078":"x"}': (False, None, None, True),
    '{"amount":1e999}': (False, None, None, True),
    '{"amount":"-1e999"}': (False, None, None, True),
    '{"amount":1.7e308}': (False, "", 1.7e308, False),
    '{"amount":null}': (False, "", None, False),
    '{"country":null,"amount":5}': (False, None, 5.0, False),
    '{"country":"brazil","amount":100.5}': (False, "brazil", 100.5, False),
    '{ "country" : "peru", "amount" : "793.30" }': (False, "peru", 793.3, False),
    '{"amount":2554.70e2,"country":"BRAZIL"}': (False, "BRAZIL", 255470.0, False),
    '{"country":"a","country":"b"}': (False, "b", 0.0, False),
    '{"country":"Bra\\u00e7il "}': (False, "Braçil ", 0.0, False),
    '{"country":"x","amount":-1452}': (False, "x", -1452.0, False),
    "{bad": (False, None, None, True),
    '{"x":1}': (False, None, None, True),
    '{"country":"x","amount":1,"currency":"BRL"}': (False, None, None, True),
    '{"country":"x","amount":4370.45': (False, None, None, True),
    '{"country":"x"} trailing': (False, None, None, True),
    '[{"country":"x"}]': (False, None, None, True),
    '{"country":1}': (False, None, None, True),
    '{"amount":"abc"}': (False, None, None, True),
    '{"amount":"NaN"}': (False, None, None, True),
    '{"amount":true}': (False, None, None, True),
    '{"country":{"a":1}}': (False, None, None, True),
}


def test_sales_decoding(spark):
    df = _one_col(spark, list(SALES_CASES))
    rows = df.select("v", payloads.decode_payload("v", payloads.SALES).alias("p")).collect()
    for r in rows:
        tomb, country, amount, bad = SALES_CASES[r.v]
        assert r.p.tombstone == tomb, r
        assert (r.p.error is not None) == bad, r
        if not bad:
            assert r.p.country == country, r
            assert r.p.amount == amount, r
        else:
            assert r.p.country is None and r.p.amount is None and r.p.error


def test_click_and_temperature_decoding(spark):
    clicks = _one_col(spark, ['{"place":"ORDER","place":"MENU"}', '{"place":123}', '{}',
                              '{"place":null}', '{"place":"MENU","device":"tablet"}', "null"])
    got = [(r.p.tombstone, r.p.place, r.p.error is not None) for r in
           clicks.select(payloads.decode_payload("v", payloads.CLICK).alias("p")).collect()]
    assert got == [(False, "MENU", False), (False, "123", False), (False, "", False),
                   (False, None, False), (False, None, True), (True, None, False)]
    temps = _one_col(spark, ['{"station":"S","temperature":253e-1}', '{"station":"S"}',
                             '{"temperature":"18.7","timestamp":5}', "null", '{"temperature":NaN}',
                             '{"station":"S","temperature":1,"unit":"C"}', '{"station":"S","timestamp":1.5}'])
    got = [(r.p.station, r.p.temperature, r.p.timestamp, r.p.error is not None) for r in
           temps.select(payloads.decode_payload("v", payloads.TEMPERATURE).alias("p")).collect()]
    assert got == [("S", 25.3, 0, False), ("S", 0.0, 0, False), (None, 18.7, 5, False),
                   (None, None, None, True), (None, None, None, True), (None, None, None, True),
                   (None, None, None, True)]


def test_encode_payload_round_trip(spark):
    df = spark.createDataFrame([("brazil", 100.0, False), (None, None, False), ("x", 1.5, True)],
                               "c string, a double, d boolean")
    enc = df.select(payloads.encode_payload({"country": F.col("c"), "amount": F.col("a")}, F.col("d")).alias("v"))
    values = [r.v for r in enc.collect()]
    assert values[0] == '{"country":"brazil","amount":100.0}'
    assert values[1] == '{"country":null,"amount":null}'
    assert values[2] is None
    back = enc.select(payloads.decode_payload("v", payloads.SALES).alias("p")).collect()
    assert (back[0].p.country, back[0].p.amount) == ("brazil", 100.0)
    assert (back[1].p.country, back[1].p.amount, back[1].p.error) == (None, None, None)
    assert back[2].p.tombstone


def test_wire_codecs(spark):
    doubles = [100.0, -0.0, float("inf"), float("-inf"), 5e-324, 2.2250738585072014e-308,
               1.7976931348623157e308, -123.456, float("nan")]
    df = spark.createDataFrame([(struct.pack(">d", d), d) for d in doubles], "b binary, d double")
    rows = df.select(wire.decode_float64("b").alias("x"),
                     F.hex(wire.encode_float64("d")).alias("h"), F.hex("b").alias("orig")).collect()
    for d, r in zip(doubles, rows):
        if math.isnan(d):
            assert math.isnan(r.x) and r.h == "7FF8000000000000"
        else:
            assert r.x == d and math.copysign(1, r.x) == math.copysign(1, d)
            assert r.h == r.orig
    ints = spark.createDataFrame([(2, -2)], "l bigint, i int")
    got = ints.select(F.hex(wire.encode_int64("l")).alias("l"), F.hex(wire.encode_int32("i")).alias("i")).first()
    assert (got.l, got.i) == ("0000000000000002", "FFFFFFFE")
    raw = spark.createDataFrame([(bytes.fromhex("FFFFFFFE"), bytes.fromhex("8000000000000000"))], "a binary, b binary")
    got = raw.select(wire.decode_int32("a").alias("a"), wire.decode_int64("b").alias("b")).first()
    assert (got.a, got.b) == (-2, -(2**63))
    bad = spark.createDataFrame([(b"\xff\xfe",), ("é".encode(),)], "b binary")
    assert [r.t for r in bad.select(wire.utf8_text("b").alias("t")).collect()] == [None, "é"]
