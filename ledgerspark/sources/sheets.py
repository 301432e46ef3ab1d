"""Worksheet exports: cell grids to header-keyed records.

An export chunk holds a cell grid, ``values``: the first list is the header
and each later list is one record.  Records are bound to columns by header
name, so the order of columns in a sheet does not matter, and a record that
is shorter than the header has its missing trailing cells read as empty
strings.  All binding is done with array functions inside the JVM; a grid is
exploded into its records, so large sheets spread over many tasks as long as
they are exported in several chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.operators.spread import spread
from ledgerspark.schema import LEDGER_COLUMNS

DUPLICATE_HEADER = "duplicate_header"
EMPTY_HEADER = "empty_header"
MISSING_LEDGER_COLUMN = "missing_ledger_column"


def configured_grids(exports: DataFrame, books: DataFrame) -> DataFrame:
    """Grids on the sheet each book is configured to read (exact name match)."""
    sheets = books.select("book_id", F.col("sheet_name").alias("_sheet_name"))
    return exports.join(sheets, "book_id").where(F.col("sheet") == F.col("_sheet_name")).drop("_sheet_name")


def current_exports(grids: DataFrame) -> DataFrame:
    """Grids of each book's newest export (latest ``exported_at``)."""
    newest = bounded_broadcast(grids.groupBy("book_id").agg(F.max("exported_at").alias("_newest")))
    return (
        grids.join(newest, "book_id")
        .where(F.col("exported_at") == F.col("_newest"))
        .drop("_newest")
    )


def header_of(values: Column) -> Column:
    return F.try_element_at(values, F.lit(1))


def header_problems(values: Column, ledger_sheet: Column) -> Column:
    """Array of problem names found in a grid's header (empty when fine)."""
    header = header_of(values)
    empty = (F.size(values) < 1) | header.isNull() | F.exists(header, lambda h: h.isNull() | (h == ""))
    duplicate = F.size(F.array_distinct(header)) < F.size(header)
    wanted = F.array(*[F.lit(c) for c in LEDGER_COLUMNS])
    missing = ledger_sheet & (F.size(F.array_except(wanted, F.coalesce(header, F.array().cast("array<string>")))) > 0)
    return F.filter(
        F.array(
            F.when(F.coalesce(duplicate, F.lit(False)), F.lit(DUPLICATE_HEADER)),
            F.when(empty, F.lit(EMPTY_HEADER)),
            F.when(F.coalesce(missing, F.lit(False)), F.lit(MISSING_LEDGER_COLUMN)),
        ),
        lambda p: p.isNotNull(),
    )


def grid_records(
    grids: DataFrame,
    columns: list[str] | None = None,
    keep: list[str] | None = None,
    on_bad_header: str = "error",
    spread_to: int | None = None,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """One row per record of each grid, cells bound by header name.

    ``columns`` are the header names to bind (default: the nine ledger
    columns); ``keep`` are grid columns carried to every record.  The record
    number ``row_no`` starts at 1.  A grid whose header repeats a name or
    lacks one of ``columns`` is an error (``on_bad_header="error"``).  With
    ``"skip"`` every grid that ``header_problems`` finds fault with as a
    ledger is left out.  ``spread_to`` spreads the records over that many
    tasks, hashed on the ``spread_by`` columns if given (see
    ``operators.spread``).
    """
    columns = columns or LEDGER_COLUMNS
    keep = keep or ["export_id", "book_id"]
    header = header_of(F.col("values"))
    wanted = F.array(*[F.lit(c) for c in columns])
    bad = (
        header.isNull()
        | (F.size(F.array_distinct(header)) < F.size(header))
        | (F.size(F.array_except(wanted, header)) > 0)
    )
    if on_bad_header == "skip":
        checked = grids.where(F.size(header_problems(F.col("values"), F.lit(True))) == 0)
        bound_header = header
    else:
        # The check sits in a projection, not a filter, so that it only sees
        # grids that survive the caller's filters and joins.
        failure = F.raise_error(
            F.concat(
                F.lit("worksheet grid has a repeated or missing header name: "),
                F.coalesce(F.array_join(header, ","), F.lit("<no header>")),
            )
        )
        checked = grids
        bound_header = F.when(bad, failure).otherwise(header)
    exploded = checked.select(
        *keep,
        bound_header.alias("_header"),
        F.posexplode(F.slice(F.col("values"), 2, F.greatest(F.size("values") - 1, F.lit(1)))).alias("_pos", "_cells"),
    )
    # Records leave the few tasks that read the grids here; binding, number
    # normalisation and typing then run spread out, in a stage of their own
    # whose generated code stays within the JVM's method size limit.
    exploded = spread(exploded, spread_to, spread_by)
    cells = [
        F.coalesce(
            F.try_element_at(F.col("_cells"), F.array_position(F.col("_header"), c).cast("int")),
            F.lit(""),
        ).alias(c)
        for c in columns
    ]
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("row_no"), *cells)


# Worksheet exports stored as JSON lines: one grid per line.
GRID_FILE_SCHEMA = "workbook STRING, sheet STRING, values ARRAY<ARRAY<STRING>>"


def read_grid_files(spark, path: str, schema: str = GRID_FILE_SCHEMA) -> DataFrame:
    """Read exported worksheet grids stored as JSON lines, with a declared schema.

    Each line holds a ``workbook``, a ``sheet`` name and the ``values`` grid
    (header first); files are split across tasks like any JSON input.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def sheet_grids(grids: DataFrame, sheet: str) -> DataFrame:
    """Grids of one worksheet, matched by exact name; no match is an error."""
    chosen = grids.where(F.col("sheet") == F.lit(sheet))
    if chosen.limit(1).count() == 0:
        raise ValueError(f"no worksheet named {sheet!r}")
    return chosen
