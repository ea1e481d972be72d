"""Cleaning jobs against their reference SQL, plus golden cases of the parsers."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from snapgrid.plans.oracles import oracle_queries

SQL = oracle_queries()


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.005",)], "m string")
    got = df.select(F.col("m").try_cast("decimal(12,2)")).first()[0]
    assert got == decimal.Decimal("1.01")
