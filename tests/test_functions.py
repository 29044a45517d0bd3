"""Golden tests of the column expressions on hand-built rows."""

import datetime as dt
from marketlens.functions.labels import item_class_label, stat_name, stat_names
from marketlens.functions.prices import format_price, unit_price


def test_unit_price(spark):
    df = spark.createDataFrame(
        [(7, None, 20), (None, 300, 3), (None, 300, 0), (None, None, 1), (None, 5, None)],
        "unit_price long, buyout long, quantity long")
    got = [r[0] for r in df.select(unit_price()).collect()]
    assert got == [7.0, 100.0, None, None, None]


def test_format_price_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234567.5,), (None,), (-3.5,)], "x double")
    got = [r[0] for r in df.select(format_price("x")).collect()]
    assert got == ["0.12", "2.67", "1234567.50", None, "-3.50"]


def test_item_class_labels_and_unknown_codes(spark):
    df = spark.createDataFrame([(2,), (12,), (None,), (15,)], "c int")
    got = [r[0] for r in df.select(item_class_label("c")).collect()]
    assert got == ["Weapon", None, None, "Miscellaneous"]


def test_stat_names_blank_differs_from_unknown(spark):
    df = spark.createDataFrame([(3,), (1,), (8,), (-1,), (None,)], "s int")
    assert [r[0] for r in df.select(stat_name("s")).collect()] == ["Agility", "", None, None, None]
    arr = spark.createDataFrame([([5, None, 7, 40],), (None,), ([],)], "a array<int>")
    got = [r[0] for r in arr.select(stat_names("a")).collect()]
    assert got == [["Intellect", None, "Stamina", None], None, []]
