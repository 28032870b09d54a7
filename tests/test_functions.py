"""Per-row rules as column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vitrine import settings
from vitrine.functions import money, text


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw, clean", [
    ("X (b (c) d)", "X d)"),
    ("PRETO (TOM (ESCURO)) LISO", "PRETO) LISO"),
    (" AZUL (1)\t", "AZUL"),
    ("A(x)B", "AB"),
    ("OFF WHITE  6", "OFF WHITE  6"),
    ("OPEN (NO END", "OPEN (NO END"),
    (" rosa chá ", "rosa chá"),
])
def test_strip_parentheticals(spark, raw, clean):
    assert one(spark, text.strip_parentheticals, raw) == clean


def test_strip_keeps_null(spark):
    assert one(spark, text.strip_parentheticals, None) is None


@pytest.mark.parametrize("raw, out", [
    ("CAMISA MC", "CAMISA MANGA CURTA"), ("C/BOLSO", "COMBOLSO"),
    ("PERFUME 200ML", "PERFUME 200MANGA LONGA"), ("BLUSA ML C/ ZIP", "BLUSA MANGA LONGA COM ZIP"),
    ("mc minúsculo", "mc minúsculo"),
])
def test_abbreviations_are_plain_substrings(spark, raw, out):
    assert one(spark, text.expand_abbreviations, raw) == out


@pytest.mark.parametrize("price, b2c, b2b", [
    (D("10.95"), D("21.90"), D("10.90")),
    (D("-1.50"), D("-2.10"), D("-1.10")),
    (D("0.00"), D("0.00"), D("0.00")),
    (None, D("0.00"), D("0.00")),
    (D("57.49"), D("114.90"), D("57.90")),
])
def test_channel_prices(spark, price, b2c, b2b):
    df = spark.createDataFrame([(price,)], "p decimal(13,2)")
    retail, wholesale = money.channel_prices(F.col("p"), D("2.0"))
    row = df.select(retail.alias("r"), wholesale.alias("w")).first()
    assert (row.r, row.w) == (b2c, b2b)


def test_decimal_multiplier_is_exact(spark):
    df = spark.createDataFrame([(D("100.00"),)], "p decimal(13,2)")
    retail, _ = money.channel_prices(F.col("p"), D("1.15"))
    assert df.select(retail.alias("r")).first().r == D("115.90")


@pytest.mark.parametrize("v, out", [(D("2.5"), 3), (D("-2.5"), -3), (D("0.4"), 0), (D("2.1"), 2)])
def test_round_half_away_from_zero(spark, v, out):
    df = spark.createDataFrame([(v,)], "v decimal(18,4)")
    assert df.select(money.to_int32(money.round_half_away(F.col("v"))).alias("o")).first().o == out


def test_out_of_int_range_becomes_null(spark):
    df = spark.createDataFrame([(D("3000000000"),)], "v decimal(18,4)")
    assert df.select(money.to_int32(money.round_half_away(F.col("v"))).alias("o")).first().o is None


def test_note_parts(spark):
    df = spark.createDataFrame([("seo||long|kw|extra",), (" a | b ",), (None,)], "n string")
    rows = df.select(*[text.note_part("n", i).alias(f"p{i}") for i in range(4)]).collect()
    miss = settings.TEXT_MISSING
    assert tuple(rows[0]) == ("seo", miss, "long", "kw")
    assert tuple(rows[1]) == ("a", "b", miss, miss)
    assert tuple(rows[2]) == (miss, miss, miss, miss)


@pytest.mark.parametrize("code, which", [
    (" modelo 02 ", 2), ("MODELO 01", 1), ("MODELO 1", 0), ("", 0), (None, 0)])
def test_care_text(spark, code, which):
    texts = {1: "K1", 2: "K2", 0: settings.CARE_UNKNOWN}
    assert one(spark, lambda c: text.care_text(c, "K1", "K2"), code) == texts[which]
