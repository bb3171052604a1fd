"""Parsing rules, masks and money sums on single values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tierlake.functions import money
from tierlake.functions.masking import mask_constant, mask_prefix
from tierlake.functions.parsing import parse_int, parse_number, parse_utc_timestamp


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_number_rule(spark):
    values = ["1e3", "NaN", "abc", "12,50", " 49.90 ", "-1.00", "Infinity", "n/a", None, "0", "1d", "0x1p3", "\t7\t", ".5"]
    got = one_column(spark, values, parse_number)
    assert got[0] == 1000.0 and math.isnan(got[1])
    assert got[2] is None and got[3] is None and got[7] is None and got[8] is None
    assert got[4] == 49.9 and got[5] == -1.0 and got[6] == math.inf and got[9] == 0.0
    assert got[10] is None and got[11] is None, "Java-only number forms are not numbers here"
    assert got[12] == 7.0 and got[13] == 0.5


def test_integer_rule(spark):
    got = one_column(spark, ["01", "1", " 2 ", "1.5", "abc", None, "99999999999", "-3"], parse_int)
    assert got == [1, 1, 2, None, None, None, None, -3]


def test_timestamp_rule(spark):
    values = [
        "2023-05-31 21:30:00-03:00",
        "2022-01-15T19:40:29Z",
        "2023-02-30 10:00:00",
        "31/12/2023 10:00",
        "not-a-date",
        "2023-01-01 10:00:00.123",
        "2023-01-01",
        "2023-1-1 10:00:00",
        "2023-01-01 10:00:00+05:30",
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r[0] for r in df.select(F.date_format(parse_utc_timestamp("s"), "yyyy-MM-dd HH:mm:ss.SSS").alias("t")).collect()]
        utc = [None if g is None else dt.datetime.strptime(g, "%Y-%m-%d %H:%M:%S.%f") + dt.timedelta(hours=3) for g in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc[0] == dt.datetime(2023, 6, 1, 0, 30)
    assert utc[1] == dt.datetime(2022, 1, 15, 19, 40, 29)
    assert utc[2] is None and utc[3] is None and utc[4] is None
    assert utc[5] == dt.datetime(2023, 1, 1, 10, 0, 0, 123000)
    assert utc[6] is None and utc[7] is None
    assert utc[8] == dt.datetime(2023, 1, 1, 4, 30)


def test_masks(spark):
    df = spark.createDataFrame([("01409",), ("9790",), (None,), ("68831 ",)], "zip string")
    assert [r[0] for r in mask_prefix(df, "zip").collect()] == ["01", "97", None, "68"]
    assert [r["city"] for r in mask_constant(df, "city").collect()] == ["REDACTED"] * 4


def test_money_sum_is_exact_and_order_free(spark):
    values = [0.1] * 10 + [0.2] * 7 + [1e-2] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double")
    one = df.repartition(1).agg(money.money_sum("v")).first()[0]
    many = df.repartition(7).agg(money.money_sum("v")).first()[0]
    assert one == many == 2.43


def test_money_sum_nan_and_empty(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (None, "b"), (2.5, "c"), (math.inf, "c")], "v double, g string")
    got = {r["g"]: (r["s"], r["m"]) for r in df.groupBy("g").agg(money.money_sum("v").alias("s"), money.money_avg("v").alias("m")).collect()}
    assert math.isnan(got["a"][0])
    assert got["b"] == (None, None)
    assert got["c"][0] == math.inf


def test_partials_merge_to_the_same_total(spark):
    df = spark.createDataFrame([(i % 5, 0.1 * i) for i in range(200)], "k int, v double")
    direct = df.agg(money.money_sum("v").alias("t")).first()["t"]
    partial = df.groupBy("k").agg(*money.partial_columns("v", "p"))
    merged = partial.agg(*money.merge_partial_columns("p")).select(money.total_of("p").alias("t")).first()["t"]
    assert direct == merged


def test_grouped_aggregate_helpers(spark):
    from tierlake.operators.aggregates import avg_by, count_distinct_by, sum_by

    df = spark.createDataFrame([("a", "o1", 1.0), ("a", "o1", 2.0), ("a", "o2", None), ("b", "o3", None)],
                               "k string, o string, v double")
    assert {r[0]: r[1] for r in count_distinct_by(df, ["k"], "o").collect()} == {"a": 2, "b": 1}
    assert {r[0]: r[1] for r in sum_by(df, ["k"], "v").collect()} == {"a": 3.0, "b": None}
    assert {r[0]: r[1] for r in avg_by(df, ["k"], "v").collect()} == {"a": 1.5, "b": None}


def test_project_joined_keeps_clashing_columns_apart(spark):
    from tierlake.operators.marts import project_joined

    a = spark.createDataFrame([("o1", "2024-01-01")], "order_id string, ingestion_date string").alias("o")
    b = spark.createDataFrame([("o1", "2024-02-01")], "order_id string, ingestion_date string").alias("i")
    joined = a.join(b, F.col("o.order_id") == F.col("i.order_id"))
    out = project_joined(joined, {"o.order_id": "order_id", "i.ingestion_date": "item_batch"})
    assert [tuple(r) for r in out.collect()] == [("o1", "2024-02-01")]


def test_sums_keep_fractions_below_a_millionth(spark):
    from tierlake.functions.money import money_sum

    row = spark.createDataFrame([(4e-7,), (4e-7,)], "v double").agg(money_sum("v")).first()
    assert row[0] == 8e-7
