import datetime as dt
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F
from daybook.functions import lenient as L
from daybook.operators import snapshots as S
from daybook.tables import read_table

TODAY = "2026-02-20"


def one(spark, value, expr_fn):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr_fn(F.col("v")).alias("out")).collect()[0]["out"]


def fails(spark, value, expr_fn):
    df = spark.createDataFrame([(value,)], "v string")
    with pytest.raises(Exception):
        df.select(expr_fn(F.col("v")).alias("out")).collect()


def test_lenient_decimal_and_integer(spark):
    cr = partial(L.decimal, positive_marker="CR")
    assert one(spark, "5cr", cr) == Decimal("5.000")
    assert one(spark, "5", cr) == Decimal("5.000")
    assert one(spark, "x", cr) is None
    assert one(spark, " 2,5.5 ", L.integer) == 26
    assert one(spark, "x", L.integer) is None


def test_lenient_dates(spark):
    d = partial(L.date, mode="prefer_past", today=TODAY)
    assert one(spark, "20260217", d) == dt.date(2026, 2, 17)
    assert one(spark, "02172026", d) == dt.date(2026, 2, 17)
    assert one(spark, "01/27/26", d) == dt.date(2026, 1, 27)
    assert one(spark, "02/10/26", d) == dt.date(2002, 10, 26)
    assert one(spark, "2026", d) is None
    assert one(spark, "garbage", d) is None
    pivot = partial(L.date, mode="pivot", pivot=50, today=TODAY)
    assert one(spark, "12/31/51", pivot) == dt.date(1951, 12, 31)
    assert one(spark, "12/31/50", pivot) == dt.date(2050, 12, 31)


def test_quarantine_and_strict_typing_agree_on_every_column(spark, odd):
    """For each bronze table: one good row, and copies of it with one cell made unreadable."""
    for table, columns in S.TYPED_COLUMNS.items():
        bronze = read_table(spark, odd, table).filter(F.size(S.unread_cells(table)) == 0)
        good = bronze.limit(1).collect()[0].asDict()
        texts = [f.name for f in bronze.schema.fields if f.dataType.simpleString() == "string"]
        rows = [good] + [good | {c: bad} for c in texts for bad in ("?", None, "99999999999", "20260226")]
        changed = spark.createDataFrame([tuple(r[c] for c in bronze.columns) for r in rows], bronze.schema)
        marked = changed.withColumn("errors", S.unread_cells(table)).cache()
        typed = [e.alias(n) for n, e in columns()]
        readable = marked.filter("size(errors) = 0")
        assert len(readable.select(*typed).collect()) == readable.count() > len(texts)
        unread = marked.filter("size(errors) > 0").collect()
        assert len(unread) > 3
        for row in (unread[0], unread[len(unread) // 2], unread[-1]):
            one = spark.createDataFrame([row], marked.schema).select(*typed)
            with pytest.raises(Exception, match="cannot parse|not found in"):
                one.collect()
