"""Periods between which a country's level of daily sale revenue shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_division(values: np.ndarray, min_days: int) -> list[int]:
    """Where to divide daily values into periods of even level: first days, then the number of days.

    Of all divisions into periods of at least ``min_days``, the one with the least sum of
    squared differences from the periods' means plus a charge for each further period.
    """
    days = len(values)
    if days < 2 * min_days or values.min() == values.max():
        return [0, days]
    values = values - values.mean()
    charge = 2 * np.mean(values**2) * np.log(days)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    cost, before = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    cost[0] = -charge
    for end in range(min_days, days + 1):
        starts = np.arange(end - min_days + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + spread + charge
        before[end] = np.argmin(total)
        cost[end] = total[before[end]]
    edges = [days]
    while edges[0]:
        edges.insert(0, int(before[edges[0]]))
    return edges


def revenue_change_points(daily: DataFrame, min_days: int = 28) -> DataFrame:
    """Periods of even daily revenue per country: country, start_day, end_day and level.

    Every country is looked at from the first to the last day of the whole table, days
    without sales counting as 0. A country's days are worked on together in one pandas
    group; there is one value for each calendar day, however many lines were sold.
    """
    known = daily.filter("date_day is not null and country is not null")
    span = {"first_day": known.agg(F.min("date_day")).scalar(), "last_day": known.agg(F.max("date_day")).scalar()}
    values = known.select("country", "date_day", F.col("revenue_gross").cast("double")).withColumns(span)

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(rows["first_day"].iloc[0], rows["last_day"].iloc[0])
        revenue = rows.set_index(pd.to_datetime(rows["date_day"]))["revenue_gross"].reindex(days).fillna(0.0).to_numpy()
        edges = best_division(revenue, min_days)
        periods = list(zip(edges, edges[1:]))
        return pd.DataFrame(
            {
                "country": rows["country"].iloc[0],
                "start_day": [days[first].date() for first, _ in periods],
                "end_day": [days[end - 1].date() for _, end in periods],
                "level": [revenue[first:end].mean() for first, end in periods],
            }
        )

    return values.groupBy("country").applyInPandas(divide, "country string, start_day date, end_day date, level double")
