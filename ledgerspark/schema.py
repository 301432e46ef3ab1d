"""Column names and schemas of the ledger and its companion tables."""

from pyspark.sql import types as T

# The nine ledger columns, in the order the loaded table stores them.
LEDGER_COLUMNS = ["year", "month", "day", "item", "type", "cost", "to", "store", "source"]

# The ledger columns plus the book each line belongs to.
BOOK_LEDGER_COLUMNS = LEDGER_COLUMNS + ["book_id"]

PERIOD_COLUMNS = ["year", "month", "day"]
TEXT_COLUMNS = ["item", "type", "to", "store", "source"]
NUMBER_COLUMNS = {"year": T.LongType(), "month": T.LongType(), "day": T.LongType(), "cost": T.DoubleType()}

LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, NUMBER_COLUMNS.get(c, T.StringType()), True) for c in LEDGER_COLUMNS]
    + [T.StructField("book_id", T.LongType(), True)]
)

SHEET_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType(), True),
        T.StructField("book_id", T.LongType(), True),
        T.StructField("workbook", T.StringType(), True),
        T.StructField("sheet", T.StringType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
        T.StructField("values", T.ArrayType(T.ArrayType(T.StringType(), True), True), True),
    ]
)

CSV_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("book_id", T.LongType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("chunk", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

LOAD_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("book_id", T.LongType(), True),
        T.StructField("flow", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("target", T.StringType(), True),
    ]
)

LEDGER_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType(), True),
        T.StructField("workbook", T.StringType(), True),
        T.StructField("sheet_name", T.StringType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("dataset", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("snapshot_key", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

TABLE_SCHEMAS = {
    "raw_data": LEDGER_SCHEMA,
    "sheet_exports": SHEET_EXPORT_SCHEMA,
    "csv_snapshots": CSV_SNAPSHOT_SCHEMA,
    "load_runs": LOAD_RUN_SCHEMA,
    "ledger_books": LEDGER_BOOK_SCHEMA,
}
