"""Column expressions shared by the operators. All are built-in Spark expressions."""

from invoicemart.functions.dates import date_id, days_between, month_start, sunday_week_of_year
from invoicemart.functions.keys import md5_key, surrogate_key
from invoicemart.functions.money import divide_money, revenue
from invoicemart.functions.text import title_case, trim_unicode

__all__ = [
    "date_id",
    "days_between",
    "divide_money",
    "md5_key",
    "month_start",
    "revenue",
    "sunday_week_of_year",
    "surrogate_key",
    "title_case",
    "trim_unicode",
]
