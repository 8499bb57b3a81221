"""Exact money arithmetic on decimal(38, 9)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from invoicemart.schemas import MONEY


def revenue(quantity: Column, unit_price: Column) -> Column:
    """quantity x price, exact: a long times a decimal(17,9) is a decimal(38,9)."""
    return (quantity * unit_price).cast(MONEY)


def divide_money(amount: Column, count: Column) -> Column:
    """amount / count rounded to 9 decimals, halves away from zero; NULL when count is 0."""
    return F.try_divide(amount, count.cast("decimal(20,0)")).cast(MONEY)
