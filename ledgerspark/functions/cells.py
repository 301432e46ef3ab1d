"""Text cells from worksheets and CSV snapshots: numbers, missing values, types.

Everything here is a built-in column expression, so it runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that the CSV loader reads as a missing value (besides the empty
# field), matched exactly.
MISSING_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Spellings a CSV column may use for booleans.
BOOLEAN_TRUE = ["TRUE", "True", "true"]
BOOLEAN_FALSE = ["FALSE", "False", "false"]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Whole numbers as most cells write them, short enough to fit 64 bits.
SHORT_WHOLE_PATTERN = r"^[+-]?[0-9]{1,18}(\.0*)?\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_number_text(text: Column) -> Column:
    """Integer, decimal or exponent notation, with no surrounding text."""
    return text.rlike(NUMBER_PATTERN)


def canonical_integer(text: Column) -> Column:
    """An integer literal in plain digits: no plus sign, no leading zeros."""
    negative = text.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(text, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    return F.when(negative & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)


def _finite(text: Column) -> Column:
    """The text as a double; NULL beyond the range of doubles."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def double_text(value: Column) -> Column:
    """The shortest text that reads back as the same double, with a decimal point.

    Plain notation with a decimal point for magnitudes from 1e-4 up to 1e16
    (``1200.5``, ``1000.0``), exponent notation beyond (``1.0e+16``,
    ``1.5e-05``).  The plain form comes from the exact decimal of the double's
    shortest digits; the exponent form rewrites the JVM's text of the double.
    """
    size = F.abs(value)
    plain = F.regexp_replace(value.try_cast("decimal(38,22)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    text = value.cast("string")
    sci = F.regexp_replace(text, r"E(-?)([0-9])$", "E$10$2")
    sci = F.regexp_replace(F.regexp_replace(sci, r"E([0-9])", "e+$1"), "E-", "e-")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value == 0, F.when(text.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        .when((size >= 1e16) | (size < 1e-4), sci)
        .otherwise(plain)
    )


def normalize_numeric_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Number-like cell text as canonical numbers, other text unchanged.

    For each of ``columns``: commas are removed; if what is left, ignoring
    outer white space, is an integer it becomes plain digits (``'007'`` ->
    ``'7'``, ``'1,200'`` -> ``'1200'``); if it is a decimal or exponent
    number it becomes the shortest text that reads back as the same double
    (``'1,200.50'`` -> ``'1200.5'``, ``'1e3'`` -> ``'1000.0'``, see
    ``double_text``).  Cells holding ``_``, empty cells and any other text
    stay exactly as they were.

    The cells of a row are packed into one array and normalised by
    ``transform`` lambdas in three passes (strip, classify, rewrite), so
    each intermediate value is computed once per cell and the expression
    exists once, not once per column: nine inlined copies exceed the JVM's
    64 KB method limit in generated code and force a slow fallback.
    """
    cells = F.array(*[F.col(f"`{c}`") for c in columns])
    stripped = F.transform(
        cells,
        lambda x: F.struct(
            x.alias("c"), F.regexp_replace(F.regexp_replace(x, ",", ""), OUTER_SPACE_PATTERN, "").alias("b")
        ),
    )
    classified = F.transform(
        stripped,
        lambda s: F.struct(
            s["c"].alias("c"),
            s["b"].alias("b"),
            F.when(s["c"].isNull() | s["c"].contains("_") | (s["b"] == ""), F.lit(0))
            .when(is_integer_text(s["b"]), F.lit(1))
            .when(is_number_text(s["b"]), F.lit(2))
            .otherwise(F.lit(0))
            .alias("k"),
        ),
    )
    rewritten = F.transform(
        classified,
        lambda s: F.when(s["k"] == 1, canonical_integer(s["b"]))
        .when(s["k"] == 2, F.coalesce(double_text(_finite(F.when(s["k"] == 2, s["b"]))), s["c"]))
        .otherwise(s["c"]),
    )
    packed = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in columns], rewritten.alias("_cells"))
    return packed.select(
        *[F.col("_cells")[columns.index(c)].alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns]
    )


def null_if_missing(cell: Column | str) -> Column:
    """NULL for an empty field or an exact missing-value token."""
    c = _col(cell)
    return F.when((c == "") | c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_whole_number(cell: Column | str, column_name: str) -> Column:
    """Text to BIGINT; ``'12.0'`` is 12.  Other text fails the job, naming the column.

    Decimals are exact for every spelling but slow, so the usual ones do without.
    """
    c = _col(cell)
    dec = F.when(is_number_text(c), c).try_cast("decimal(38,6)")
    whole = dec.isNotNull() & (dec == F.floor(dec)) & (F.abs(dec) < F.lit(9.2e18))
    return (
        F.when(c.isNull(), F.lit(None).cast("long"))
        .when(c.rlike(SHORT_WHOLE_PATTERN), F.substring_index(c, ".", 1).cast("long"))
        .when(whole, dec.cast("long"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"column {column_name} holds text that is not a whole number: "), c))
        )
    )


def parse_number(cell: Column | str, column_name: str) -> Column:
    """Text to DOUBLE.  Non-numeric text fails the job, naming the column."""
    c = _col(cell)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(is_number_text(c), c.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"column {column_name} holds text that is not a number: "), c)))
    )


def whole_number_or_null(cell: Column | str) -> Column:
    """Text to BIGINT as ``parse_whole_number`` does, but other text to NULL."""
    exact = F.when(is_number_text(_col(cell)), _col(cell)).try_cast("decimal(38,6)")
    return F.when((exact == F.floor(exact)) & (F.abs(exact) < F.lit(9.2e18)), exact.cast("long"))


def number_or_null(cell: Column | str) -> Column:
    """Text to DOUBLE as ``parse_number`` does, but other text and numbers beyond its range to NULL."""
    number = F.when(is_number_text(_col(cell)), _col(cell)).try_cast("double")
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def inferred_type(values_all_boolean: Column, values_all_integer: Column, values_all_number: Column) -> Column:
    """Type name from three "every non-NULL value is ..." flags (NULL = no values)."""
    return (
        F.when(values_all_boolean.isNull(), F.lit("STRING"))
        .when(values_all_boolean, F.lit("BOOLEAN"))
        .when(values_all_integer, F.lit("BIGINT"))
        .when(values_all_number, F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )


def is_boolean_text(text: Column) -> Column:
    return text.isin(BOOLEAN_TRUE + BOOLEAN_FALSE)
