"""The building blocks of the reports and loads, each runnable on its own.

The monthly report is, step by step: read the ledger and the stored type
dimension by name, join them on type, keep one side, total each side per
month, join the monthly totals left and right, fill missing sides with 0,
take savings, and merge the two joins with a distinct union.  The one-pass
report in ``plans.reports`` computes the same rows without the repeated
scans; these jobs expose each step for inspection and testing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M
from ledgerspark.operators import pnl as P
from ledgerspark.operators.joins import bounded_broadcast, materialise
from ledgerspark.operators.typing import infer_types
from ledgerspark.plans import models
from ledgerspark.plans.sql_common import EXPENSE_LIST, INCOME_LIST, LISTED_LIST
from ledgerspark.schema import BOOK_LEDGER_COLUMNS
from ledgerspark.session import work_dir
from ledgerspark.sources import catalog
from ledgerspark.sources import snapshot_files as SF
from ledgerspark.sources.many_files import read_in_small_tasks
from ledgerspark.sources.tables import read_ledger, table_path

PERIOD = ["year", "month"]

# ---------------------------------------------------------------------------
# Sources and sinks


def csv_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as a CSV snapshot, then read it back inferring column types."""
    path = work_dir(spark, "csv_infer_scan") + "/raw_data.csv"
    SF.write_snapshot(read_ledger(spark, data_dir).select(*BOOK_LEDGER_COLUMNS), path)
    with read_in_small_tasks(spark):
        return infer_types(SF.read_snapshot(spark, path, BOOK_LEDGER_COLUMNS))


def table_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV-inferred ledger into a table, replacing the previous one."""
    table = f"{catalog.default_database(spark)}.inferred_ledger"
    ledger = csv_infer_scan(spark, data_dir)
    with read_in_small_tasks(spark):
        return catalog.replace_table(ledger, table)


def catalog_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ledger files as a catalog table and read it by name."""
    table = f"{catalog.default_database(spark)}.ledger_files"
    models.register_ledger(spark, table, table_path(data_dir, "raw_data"))
    return spark.table(catalog.quote_name(table))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the type dimension as a table and read the stored rows."""
    table = f"{catalog.default_database(spark)}.binary_type"
    return models.build_dimension(read_ledger(spark, data_dir), table)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly report as a view over the ledger and stored dimension."""
    return models.build_models(spark, data_dir)


LEDGER_SQL = 'SELECT year, month, day, item, type, cost, "to", store, source, book_id FROM raw_data'

# ---------------------------------------------------------------------------
# Projections, predicates and joins on type


def _dimension_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows joined to a fresh dimension on type (NULL types drop out).

    The dimension has one row per distinct type; it is broadcast only after
    its row count has been checked (``operators.joins``).
    """
    dim = bounded_broadcast(P.type_dimension(ledger).where(F.col("type").isNotNull()))
    return ledger.alias("raw").join(dim.alias("dim"), F.col("raw.type") == F.col("dim.type"))


def type_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct type and whether it is in the expense list and the income list."""
    types = read_ledger(spark, data_dir).select("type").distinct()
    return types.select(
        "type",
        F.coalesce(C.is_expense("type"), F.lit(False)).alias("in_expense_list"),
        F.coalesce(C.is_income("type"), F.lit(False)).alias("in_income_list"),
    )


TYPE_IN_LIST_SQL = f"""
SELECT DISTINCT type, coalesce(type IN ({EXPENSE_LIST}), FALSE) AS in_expense_list,
       coalesce(type IN ({INCOME_LIST}), FALSE) AS in_income_list
FROM raw_data
"""


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per type seen, NULL included."""
    return read_ledger(spark, data_dir).select("type").distinct()


DISTINCT_TYPES_SQL = "SELECT DISTINCT type FROM raw_data"


def classify_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct type with its label; the first matching rule wins."""
    return P.type_dimension(read_ledger(spark, data_dir))


CLASSIFY_CASE_SQL = f"""
SELECT DISTINCT type, CASE WHEN type IN ({EXPENSE_LIST}) THEN 'EXPENSES'
                          WHEN type IN ({INCOME_LIST}) THEN 'INCOME' ELSE 'UNASSIGNED' END AS binary_type
FROM raw_data
"""


def join_inner_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row joined to its type's label; rows with NULL type drop out."""
    return _dimension_rows(read_ledger(spark, data_dir)).select("raw.*", "dim.binary_type")


JOIN_INNER_TYPE_SQL = f"""
SELECT year, month, day, item, type, cost, "to", store, source, book_id,
       CASE WHEN type IN ({EXPENSE_LIST}) THEN 'EXPENSES'
            WHEN type IN ({INCOME_LIST}) THEN 'INCOME' ELSE 'UNASSIGNED' END AS binary_type
FROM raw_data WHERE type IS NOT NULL
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger columns of the rows that join to an expense or income type."""
    joined = _dimension_rows(read_ledger(spark, data_dir))
    return joined.where(F.col("dim.binary_type").isin(C.EXPENSES, C.INCOME)).select("raw.*")


PROJECT_COLUMNS_SQL = f"{LEDGER_SQL} WHERE type IN ({LISTED_LIST})"


def filter_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose type the dimension labels EXPENSES, all columns."""
    joined = _dimension_rows(read_ledger(spark, data_dir))
    return joined.where(F.col("dim.binary_type") == C.EXPENSES).select("raw.*")


FILTER_BY_LABEL_SQL = f"{LEDGER_SQL} WHERE type IN ({EXPENSE_LIST})"

# ---------------------------------------------------------------------------
# Monthly totals, their joins, fill, savings and union


def _side_totals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ledger = read_ledger(spark, data_dir)
    exp = P.side_totals(ledger, PERIOD, C.EXPENSES, "expenses")
    inc = P.side_totals(ledger, PERIOD, C.INCOME, "income")
    return exp, inc


def _joined_months(exp: DataFrame, inc: DataFrame, how: str) -> DataFrame:
    e, i = exp.alias("e"), inc.alias("i")
    on = (F.col("e.year") == F.col("i.year")) & (F.col("e.month") == F.col("i.month"))
    keys = "e" if how == "left" else "i"
    return e.join(i, on, how).select(
        F.col(f"{keys}.year").alias("year"), F.col(f"{keys}.month").alias("month"), "e.expenses", "i.income"
    )


def join_left_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expense month with its income where there is some (NULL otherwise)."""
    return _joined_months(*_side_totals(spark, data_dir), "left")


def join_right_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every income month with its expenses where there are some; keys from the income side."""
    return _joined_months(*_side_totals(spark, data_dir), "right")


def _filled(joined: DataFrame) -> DataFrame:
    zero = F.lit(0.0)
    return joined.select(
        "year", "month", F.coalesce("expenses", zero).alias("expenses"), F.coalesce("income", zero).alias("income")
    )


def fill_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both month joins with a missing or NULL side as 0, duplicates merged.

    The monthly totals are computed once, in one pass over the ledger, and
    serve both joins.
    """
    totals = materialise(round_amounts(spark, data_dir))
    exp, inc = (
        totals.where(F.col("binary_type") == label).select(*PERIOD, F.col("total").alias(name))
        for label, name in ((C.EXPENSES, "expenses"), (C.INCOME, "income"))
    )
    return _filled(_joined_months(exp, inc, "left")).unionByName(_filled(_joined_months(exp, inc, "right"))).distinct()


def _savings() -> Column:
    return M.difference(F.col("income").cast(M.MONEY), F.col("expenses").cast(M.MONEY)).alias("savings")


def net_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings (income - expenses, rounded) for each filled month row."""
    return fill_missing_totals(spark, data_dir).select("year", "month", _savings())


def union_distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left and right month joins, filled and merged without repeats, with savings."""
    return fill_missing_totals(spark, data_dir).select("year", "month", "expenses", "income", _savings())


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's exact monthly sum rounded to cents half away from zero."""
    rows = P.classified_rows(read_ledger(spark, data_dir))
    return rows.groupBy("year", "month", "binary_type").agg(M.as_amount(M.exact_sum("cost")).alias("total"))


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expense totals in ascending period order, NULLs first."""
    exp, _ = _side_totals(spark, data_dir)
    return exp.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def sort_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type dimension in ascending label order."""
    return P.type_dimension(read_ledger(spark, data_dir)).orderBy("binary_type")


_MONTH_SIDES = f"""
exp AS (SELECT year, month, ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2) AS expenses FROM raw_data
        WHERE type IN ({EXPENSE_LIST}) GROUP BY year, month),
inc AS (SELECT year, month, ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2) AS income FROM raw_data
        WHERE type IN ({INCOME_LIST}) GROUP BY year, month)"""

JOIN_LEFT_MONTHS_SQL = f"""
WITH {_MONTH_SIDES}
SELECT e.year, e.month, CAST(e.expenses AS DOUBLE) AS expenses, CAST(i.income AS DOUBLE) AS income
FROM exp e LEFT JOIN inc i ON e.year = i.year AND e.month = i.month
"""

JOIN_RIGHT_MONTHS_SQL = f"""
WITH {_MONTH_SIDES}
SELECT i.year, i.month, CAST(e.expenses AS DOUBLE) AS expenses, CAST(i.income AS DOUBLE) AS income
FROM exp e RIGHT JOIN inc i ON e.year = i.year AND e.month = i.month
"""

FILL_MISSING_TOTALS_SQL = f"""
SELECT year, month, IFNULL(expenses, 0) AS expenses, IFNULL(income, 0) AS income FROM ({JOIN_LEFT_MONTHS_SQL})
UNION
SELECT year, month, IFNULL(expenses, 0) AS expenses, IFNULL(income, 0) AS income FROM ({JOIN_RIGHT_MONTHS_SQL})
"""

NET_SAVINGS_SQL = f"""
SELECT year, month,
       CAST(ROUND(CAST(income AS DECIMAL(24,6)) - CAST(expenses AS DECIMAL(24,6)), 2) AS DOUBLE) AS savings
FROM ({FILL_MISSING_TOTALS_SQL})
"""

UNION_DISTINCT_MONTHS_SQL = f"""
SELECT year, month, expenses, income,
       CAST(ROUND(CAST(income AS DECIMAL(24,6)) - CAST(expenses AS DECIMAL(24,6)), 2) AS DOUBLE) AS savings
FROM ({FILL_MISSING_TOTALS_SQL})
"""

ROUND_AMOUNTS_SQL = f"""
SELECT year, month, CASE WHEN type IN ({EXPENSE_LIST}) THEN 'EXPENSES' ELSE 'INCOME' END AS binary_type,
       CAST(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2) AS DOUBLE) AS total
FROM raw_data WHERE type IN ({LISTED_LIST}) GROUP BY 1, 2, 3
"""

SORT_BY_PERIOD_SQL = f"""
SELECT year, month, CAST(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2) AS DOUBLE) AS expenses
FROM raw_data WHERE type IN ({EXPENSE_LIST}) GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST
"""

SORT_BY_LABEL_SQL = CLASSIFY_CASE_SQL + " ORDER BY binary_type"

MATERIALIZE_TABLE_SQL = CLASSIFY_CASE_SQL
