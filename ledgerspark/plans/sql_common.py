"""Shared fragments of the DuckDB SQL that states what each job returns.

The fragments restate the category lists as SQL literals.  Each job's SQL
sits beside the job; the tests run it over the same parquet tables,
registered as views under their table names, and compare the rows.
"""

from ledgerspark.functions.categories import EXPENSE_TYPES, INCOME_TYPES


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


EXPENSE_LIST = _sql_list(EXPENSE_TYPES)
INCOME_LIST = _sql_list(INCOME_TYPES)
LISTED_LIST = _sql_list(EXPENSE_TYPES + INCOME_TYPES)

# Ledger rows with their label; the label is NULL for unassigned rows.
LABELLED = f"""
labelled AS (
  SELECT *, CASE WHEN type IN ({EXPENSE_LIST}) THEN 'EXPENSES'
                 WHEN type IN ({INCOME_LIST}) THEN 'INCOME' END AS label,
         CAST(cost AS DECIMAL(24,6)) AS amount
  FROM raw_data
)"""
