"""Zipped daily news or loan files in storage, unpacked into lines in parallel.

Each archive is one `binaryFile` row, so Spark spreads archives over tasks; a task
unpacks its archives with the standard zip codec and streams out Arrow batches of
lines. A corrupt archive yields one error row instead of failing the job.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ZIP_LINES_SCHEMA = "archive string, member string, line_no bigint, line string, error string"

_COLUMNS = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string()),
                      ("error", pa.string())])
#: Lines, and characters in them, after which a batch is handed on.
_BATCH, _BATCH_CHARS = 8192, 1 << 24


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _COLUMNS, strict=True)], schema=_COLUMNS)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows: list[tuple] = []
            chars = 0
            try:
                # Read in place: a copy of the archive would double the memory that it takes.
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:
                    for member in zf.namelist():
                        if member.endswith("/"):
                            continue
                        with zf.open(member) as fh:
                            wrapper = io.TextIOWrapper(fh, encoding="utf-8",
                                                       errors="replace", newline="\n")
                            for no, line in enumerate(wrapper, start=1):
                                rows.append((path, member, no, line.rstrip("\n"), None))
                                chars += len(line)
                                if len(rows) >= _BATCH or chars >= _BATCH_CHARS:
                                    yield _batch(rows)
                                    rows, chars = [], 0
            except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError) as exc:
                rows.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
            if rows:
                yield _batch(rows)


def read_zip_members(spark: SparkSession, path_glob: str) -> DataFrame:
    """Lines of every member of every zip archive matching `path_glob`.

    Columns: archive, member, line_no (1-based within the member), line, error.
    Good archives give error NULL; a corrupt one gives a single row with the error
    text and the other columns NULL, and the job carries on.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInArrow(_unpack, ZIP_LINES_SCHEMA)
