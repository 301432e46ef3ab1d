"""CSV snapshot files: a store of finished exports, each snapshot at its own key.

Every export goes to a new folder of the store, ``<number>-<id>``.  In it a
snapshot's part files lie in the folder that its key names.  A marker file is
written last, and readers take the newest folder that has one.  So an export
that stops part-way leaves the one before it in place.  Replaced exports stay
for jobs that still read them; remove their folders when none does.

Each part file starts with the header line.  Fields holding a comma, quote or
line break are double-quoted with inner quotes doubled; empty and NULL cells
are empty fields; outer spaces are kept.
"""

from __future__ import annotations

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.sources.many_files import listed_in_bulk

KEY_COLUMN = "snapshot_key"
FINISHED = "_FINISHED"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# A part file is read back by one task, so a task that writes many records
# deals them over several files.
FILE_OPTIONS = {**WRITE_OPTIONS, "maxRecordsPerFile": "500000"}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


class _Store:
    """The folder of a store, through the file system that Spark uses for it."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def new_export(self) -> str:
        """A folder for the next export, numbered after all that were begun."""
        begun = self.files.globStatus(self._path(f"{self.root}/*-*")) or []
        last = max((int(f.getPath().getName().split("-")[0]) for f in begun), default=0)
        return f"{self.root}/{last + 1:08d}-{uuid.uuid4().hex[:12]}"

    def current(self) -> str:
        finished = self.files.globStatus(self._path(f"{self.root}/*-*/{FINISHED}")) or []
        if not finished:
            raise FileNotFoundError(f"{self.root} holds no finished export")
        return f"{self.root}/{max(f.getPath().getParent().getName() for f in finished)}"

    def finish(self, export: str) -> None:
        self.files.create(self._path(f"{export}/{FINISHED}")).close()

    def move_to_keys(self, folders: list[str]) -> None:
        """Move the files of each ``<export>/snapshot_key=<escaped key>`` to ``<export>/<key>``."""
        targets = [self._target(folder) for folder in folders]
        # A folder moves whole, unless its key is also part of another key.
        shared = {str(parent) for target in targets for parent in PurePosixPath(target).parents}
        shared |= {target for target, times in Counter(targets).items() if times > 1}
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(self._move, folders, targets, [target not in shared for target in targets]))

    def _target(self, folder: str) -> str:
        source = self._path(folder)
        key = unquote(source.getName().split("=", 1)[1])
        if ".." in key.split("/") or not key.strip("/"):
            raise ValueError(f"snapshot key {key!r} names no folder in the store")
        return self._path(f"{source.getParent()}/{key.strip('/')}").toUri().getPath()

    def _move(self, folder: str, target: str, whole: bool) -> None:
        source, target = self._path(folder), self._path(self._path(folder).getParent(), target)
        self.files.mkdirs(target.getParent() if whole else target)
        if whole:
            self.files.rename(source, target)
            return
        for file in self.files.listStatus(source):
            self.files.rename(file.getPath(), self._path(target, file.getPath().getName()))
        self.files.delete(source, False)


def write_snapshot(df: DataFrame, root: str) -> None:
    """Write ``df`` as one CSV snapshot to the store at ``root``, replacing the one before."""
    store = _Store(df.sparkSession, root)
    export = store.new_export()
    df.write.options(**FILE_OPTIONS).csv(export)
    store.finish(export)


def write_snapshots(records: DataFrame, root: str, columns: list[str]) -> None:
    """Write one snapshot per ``snapshot_key`` to the store at ``root``, replacing all before.

    Keys that have no records in ``records`` have no snapshot afterwards.
    Each task writes one part file per key it holds, so rows are best
    grouped by key and source chunk beforehand: a key's snapshot is then a
    few part files, and a very large book is still written by several tasks.
    """
    store = _Store(records.sparkSession, root)
    export = store.new_export()
    records.select(KEY_COLUMN, *columns).write.partitionBy(KEY_COLUMN).options(**FILE_OPTIONS).csv(export)
    # Spark names the folders after column and key; renaming them moves no data.
    written = store.files.globStatus(store._path(f"{export}/{KEY_COLUMN}=*")) or []
    store.move_to_keys([f.getPath().toString() for f in written])
    store.finish(export)


def read_snapshot(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Read the cells of the snapshot in a store as text, binding columns by header name."""
    return _read_cells(spark, _Store(spark, root).current(), columns)


def read_snapshots(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Read every snapshot of the newest finished export under ``root``: the key and the cells as text."""
    export = _Store(spark, root).current()
    file = F.substring_index("_metadata.file_path", export.rsplit("/", 1)[1] + "/", -1)
    key = F.url_decode(F.replace(F.regexp_replace(file, "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    return _read_cells(spark, export, columns).select(key.alias(KEY_COLUMN), *columns)


def _read_cells(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    with listed_in_bulk(spark):
        return spark.read.schema(schema).options(**READ_OPTIONS, recursiveFileLookup="true").csv(folder)


def text_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Empty fields read back as NULL; show them as the empty strings they were."""
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c) for c in df.columns])
