"""Amounts and text search on hand-made values."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketspark.functions.text import contains, parse_money


def test_amounts_round_once_and_keep_their_sign(spark):
    texts = ["1.00499999999999", " 1.005 ", "-0.004", "-0", "0.004", "1e2", "9999999999.99", "99999999999", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t")).collect()
    expected = ["1.00", "1.01", "-0.01", "0.00", "0.00", "100.00", "9999999999.99", None, None]
    assert [r[0] for r in rows] == [e and Decimal(e) for e in expected]


def test_search_ignores_case_of_any_letter(spark):
    names = ["wıdget", "WIDGET", "Roſe", "gadget", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(contains("n", "widget")).collect()] == [True, True, False, False, False]
    assert df.where(contains("n", "ros")).select(F.count("*")).first()[0] == 1
