import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from invoicemart.functions.dates import date_id, sunday_week_of_year
from invoicemart.functions.keys import surrogate_key
from invoicemart.functions.money import divide_money, revenue
from invoicemart.functions.text import title_case, trim_unicode


def test_title_case_and_trim(spark):
    samples = [
        ("\tSET/6 (BIG) KID'S 50CM", "Set/6 (Big) Kid's 50cm"),
        (" RED T-LIGHT ", "Red T-Light"),
        (" ÉCOLE élan ", "École Élan"),
        ("A\tB", "A\tB"),
        ("a b", "A B"),
        ("x--y  z", "X--Y  Z"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in samples], "s string")
    got = [r[0] for r in df.select(title_case(trim_unicode(F.col("s")))).collect()]
    assert got == [e for _, e in samples]


def test_order_line_key_rendering(spark):
    row = ("1001", "10001", 10, Decimal("2.000000000"), dt.datetime(2010, 1, 1, 9, 0))
    df = spark.createDataFrame([row, (None, "X", None, Decimal("0"), None)], "i string, s string, q long, p decimal(17,9), t timestamp_ntz")
    key = surrogate_key(
        [(F.col("i"), df.schema["i"].dataType), (F.col("s"), df.schema["s"].dataType), (F.col("q"), df.schema["q"].dataType),
         (F.col("p"), df.schema["p"].dataType), (F.col("t"), df.schema["t"].dataType)]
    )
    got = [r[0] for r in df.select(key).collect()]
    assert got[0] == hashlib.md5(b"1001-10001-10-2-2010-01-01 09:00:00+00").hexdigest()
    null = "_dbt_utils_surrogate_key_null_"
    assert got[1] == hashlib.md5(f"{null}-X-{null}-0-{null}".encode()).hexdigest()


def test_money_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("0.123456789"), Decimal("20"), 3)], "q long, p decimal(17,9), a decimal(38,9), n long")
    r = df.select(revenue(F.col("q"), F.col("p")).alias("r"), divide_money(F.col("a"), F.col("n")).alias("d")).first()
    assert r["r"] == Decimal("0.370370367")
    assert r["d"] == Decimal("6.666666667")
    zero = df.select(divide_money(F.col("a"), F.lit(0)).alias("d")).first()["d"]
    assert zero is None


def test_date_id(spark):
    df = spark.createDataFrame([(dt.date(2010, 1, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(date_id(F.col("d"))).collect()] == [20100131, None]
    assert df.select(sunday_week_of_year(F.col("d"))).first()[0] == int(dt.date(2010, 1, 31).strftime("%U"))
