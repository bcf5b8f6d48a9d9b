"""Property check: the Column parsers agree with a plain Python reading on random texts."""

from __future__ import annotations

import decimal
import random
import re

from cabflow.functions.text import parse_double, parse_int, parse_integral, parse_money

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACES = " \t\n\r\f\v"


def random_texts(n: int, seed: int = 11) -> list[str]:
    rnd = random.Random(seed)
    alphabet = "0123456789" * 4 + "+-..eE" + " \t" + "aNnIfxd,"
    words = ["NaN", "None", "NULL", "Infinity", "inf", "1d", "0x1p3", "", " ", "1e400"]
    out = []
    for _ in range(n):
        if rnd.random() < 0.1:
            out.append(rnd.choice(words))
        else:
            out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 9))))
    return out


def py_double(t):
    s = t.strip(SPACES)
    return float(s) if DECIMAL.fullmatch(s) else None


def py_int(t):
    s = t.strip(SPACES)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def py_money(t):
    s = t.strip(SPACES)
    if not DECIMAL.fullmatch(s):
        return None
    try:
        v = decimal.Decimal(s).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    return v if abs(v) < decimal.Decimal("100000000") else None


def test_parsers_match_python_reading(spark):
    texts = random_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_double("t").alias("d"), parse_int("t").alias("i"),
                     parse_money("t").alias("m")).collect()
    for r in rows:
        assert r.d == py_double(r.t), r.t
        assert r.i == py_int(r.t), r.t
        assert r.m == py_money(r.t), r.t


def test_zero_with_large_exponent(spark):
    df = spark.createDataFrame([("0e76",), ("-0.00E40",), ("2.0",), ("2.5",), ("1e-400",)], "t string")
    got = [(r.i, None if r.m is None else str(r.m))
           for r in df.select(parse_integral("t").alias("i"), parse_money("t").alias("m")).collect()]
    assert [g[1] for g in got] == ["0.00", "0.00", "2.00", "2.50", "0.00"]
    assert [g[0] for g in got[:4]] == [0, 0, 2, None]


def test_whole_numbers_are_judged_on_all_digits(spark):
    wanted = {"2": 2, "2.0": 2, "2.00000000001": None, "2.0000000000000000000001": None, "1.5e1": 15, "1.55e1": None,
              "20e-1": 2, "25e-1": None, "0e76": 0, "-3.": -3, "0.0": 0, "1e2": 100}
    rows = spark.createDataFrame([(t,) for t in wanted], "t string").select("t", parse_integral("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == wanted
