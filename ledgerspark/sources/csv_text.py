"""CSV text held in table cells (snapshot chunks) as cell grids.

A snapshot chunk is a complete CSV document: a header line and data lines,
comma-separated, double-quote quoting with doubled inner quotes, quoted
fields may span lines, and lines end in LF or CRLF.  Texts are split by
regular expressions in Spark, one text at a time, so that memory doesn't grow
with the number of texts a task reads; header binding and typing reuse the
worksheet grid operators.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.operators.spread import spread

# A quoted field ends at its closing quote, or with the text if it has none;
# what stands between that quote and the next comma still belongs to it.
QUOTED = r'(?s)^"((?:[^"]|"")*+)"?(.*)$'
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,\r\n]*+'
LINE = rf"({FIELD}(?:,{FIELD})*+)(?:\r\n?|\n|\z)"


def csv_grid(text: Column | str) -> Column:
    """The CSV document in ``text`` as an ``array<array<string>>`` grid; blank lines are skipped."""
    text = F.col(text) if isinstance(text, str) else text
    lines = F.filter(F.regexp_extract_all(text, F.lit(LINE)), lambda line: line != "")
    return F.transform(lines, _cells)


def _cells(line: Column) -> Column:
    # With a comma before the first field too, each field is a comma and what follows it.
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"))
    return F.when(line.contains('"'), F.transform(fields, _cell)).otherwise(F.split(line, ",", -1))


def _cell(field: Column) -> Column:
    """What a field says: without its quotes, and doubled ones in them as one."""
    quoted = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(quoted, F.regexp_extract(field, QUOTED, 2))).otherwise(field)


def parse_csv_text(text: str | None) -> list[list[str]] | None:
    """The same grid of one text at hand, outside Spark."""
    if text is None:
        return None
    csv.field_size_limit(2**31 - 1)  # a field may be as long as Spark can hold
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True, strict=False)
    return [row for row in reader if row]


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Chunks of each object key's newest snapshot (latest ``written_at``)."""
    newest = bounded_broadcast(snapshots.groupBy("object_key").agg(F.max("written_at").alias("_newest")))
    return snapshots.join(newest, "object_key").where(F.col("written_at") == F.col("_newest")).drop("_newest")


def snapshot_grids(chunks: DataFrame, spread_to: int | None = None) -> DataFrame:
    """Snapshot chunks with their parsed grid in ``values``.

    ``spread_to`` spreads the chunks over that many tasks before parsing
    (see ``operators.spread``).
    """
    return spread(chunks, spread_to).withColumn("values", csv_grid("body"))
