import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions.parsing import local_date, local_hour, parse_amount, parse_date, \
    parse_instant
from shoplake.functions.text import channel_key, page_key, page_type, product_id

TZ = "America/Sao_Paulo"


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


def test_amounts(spark):
    cases = {"100.00": 100.0, " 37.85 ": 37.85, "1e3": 1000.0, "-46.03": -46.03, "0": 0.0,
             "abc": None, "1,234.50": None, "12.5d": None, "NaN": None, "": None, None: None}
    for text, want in cases.items():
        assert _one(spark, parse_amount, text) == want, text


def test_dates(spark):
    cases = {"2024-03-01": dt.date(2024, 3, 1), "2024-02-30": None, "n/a": None, "": None,
             "2024-03": None, " 2024-03-01": None, "2024-3-1": None}
    for text, want in cases.items():
        assert _one(spark, parse_date, text) == want, text


def test_instants_are_session_zone_free(spark):
    rows = [("2024-03-01T10:00:00", 13), ("2024-03-01 10:00:00.5", 13),
            ("2024-03-02T01:30:00Z", 1), ("2024-03-01T22:30:00-03:00", 1),
            ("2024-03-03T12:00:00.000001", 15)]
    for old in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", old)
        for text, utc_hour in rows:
            df = spark.createDataFrame([(text,)], "v string")
            micros = df.select(F.unix_micros(parse_instant("v", TZ))).first()[0]
            assert micros is not None, text
            assert (micros // 3_600_000_000) % 24 == utc_hour, text
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bad_instants(spark):
    for text in ["bad", "", "2024-02-30T10:00:00", "2024-03-01T24:00:00", "2024-03-01",
                 "2024-03-01T10:00:00.1234567", "12", None]:
        assert _one(spark, lambda c: parse_instant(c, TZ), text) is None, text


def test_local_date_and_hour(spark):
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([("2024-03-02T01:30:00Z",)], "v string")
        row = df.select(local_date(parse_instant("v", TZ), TZ).alias("d"),
                        local_hour(parse_instant("v", TZ), TZ).alias("h")).first()
        assert row["d"] == dt.date(2024, 3, 1) and row["h"] == 22
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_and_pages(spark):
    assert _one(spark, channel_key, " Organic ") == "organic"
    assert _one(spark, channel_key, "") == "unknown"
    assert _one(spark, channel_key, None) == "unknown"
    assert _one(spark, page_key, " /Search/?q=café ") == "/search"
    assert _one(spark, page_key, "/") == "/"
    assert _one(spark, page_key, "   ") is None
    assert _one(spark, lambda c: page_type(page_key(c)), "/PRODUCT/12/") == "product"
    assert _one(spark, lambda c: product_id(page_key(c)), "/product/0012") == 12
    assert _one(spark, lambda c: product_id(page_key(c)), "/product/x1") is None
