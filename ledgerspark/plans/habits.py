"""Spending habits: lasting changes of a book's monthly spending, and stores used together."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import calendar as K
from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M
from ledgerspark.operators.joins import materialise
from ledgerspark.plans.insights import tidy_name
from ledgerspark.sources.tables import read_ledger

# A level of spending lasts for so many months at least.
LEAST_MONTHS = 3
# Share of all baskets that must hold a set of stores.
LEAST_SHARE = 0.05


def _spending_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(C.is_expense("type") & K.valid_period())


def level_starts(series: np.ndarray) -> list[int]:
    """Where the stretches of a series begin that fit it best with one mean each.

    The squared distances from the means, plus a fixed amount per stretch, add
    up to the least.  That amount grows with the noise between neighbours, so
    that noise alone makes no stretch.  Of equally good cuts, those with the
    fewest stretches are taken.  The best cut of each beginning of the series
    builds on those of shorter ones.
    """
    n = len(series)
    if n < 2 * LEAST_MONTHS:
        return [0]
    x = series - series.mean()
    amount = np.mean(np.diff(x) ** 2) * math.log(n)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x**2)]
    equal = 1e-9 * squares[-1]  # what rounding may add
    total, stretches, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = 0
    for end in range(LEAST_MONTHS, n + 1):
        begin = np.arange(0, end - LEAST_MONTHS + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = total[begin] + np.maximum(spread, 0) + amount
        good = begin[cost <= cost.min() + equal]
        start[end] = good[np.argmin(stretches[good])]
        total[end], stretches[end] = cost[start[end]], stretches[start[end]] + 1
    starts, at = [], n
    while at:
        at = int(start[at])
        starts.append(at)
    return starts[::-1]


def _book_levels(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["year", "month"])
    spent = [int(s * 10**6) for s in months["spent"]]
    starts = level_starts(np.array(spent, float))
    levels = [float(Fraction(sum(spent[a:b]), (b - a) * 10**6)) for a, b in zip(starts, [*starts[1:], len(spent)], strict=True)]
    first = months.iloc[starts]
    return pd.DataFrame({
        "book_id": first["book_id"], "year": first["year"], "month": first["month"],
        "months": np.diff([*starts, len(spent)]), "level": levels, "previous_level": [None, *levels[:-1]],
    })


def spending_levels_over_time(ledger: DataFrame) -> DataFrame:
    """Per book, the stretches of months over which its spending kept one level.

    A task gets the months of one book, never its rows.  Months without
    expenses are skipped.
    """
    monthly = _spending_rows(ledger).groupBy("book_id", "year", "month").agg(F.coalesce(M.exact_sum("cost"), F.lit(0).cast(M.MONEY)).alias("spent"))
    columns = "book_id long, year long, month long, months long, level double, previous_level double"
    return monthly.groupBy("book_id").applyInPandas(_book_levels, columns)


def spending_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months in which a book's level of spending changed lastingly, with the level before and after."""
    return spending_levels_over_time(read_ledger(spark, data_dir))


def store_sets(ledger: DataFrame, min_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of two or more stores that households use in the same month, in ``min_share`` of all baskets or more.

    A basket is what one book used in one month.  The sets grow from frequent
    stores only, each branch in a task of its own, so rare ones are never
    formed.
    """
    named = _spending_rows(ledger).select("book_id", "year", "month", tidy_name(F.col("store")).alias("store")).where("store <> ''")
    baskets = materialise(named.groupBy("book_id", "year", "month").agg(F.collect_set("store").alias("items")).select("items"))
    total = baskets.count()
    # Half a basket less than needed, so that rounding can't ask for one more.
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.array_sort("items").alias("stores"), F.col("freq").alias("baskets"), (F.col("freq") / F.lit(max(total, 1))).alias("share")
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sets of stores that households often use in the same month."""
    return store_sets(read_ledger(spark, data_dir))
