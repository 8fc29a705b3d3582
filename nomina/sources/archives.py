"""ZIP expansion inside Arrow batches; imported by Python workers, so it holds no Spark columns."""

from __future__ import annotations

import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import types as T

# Uncompressed bytes that are passed on together.
BATCH_BYTES = 32 << 20

MEMBER_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

_ARROW_SCHEMA = pa.schema([
    ("source_id", pa.string()), ("archive_path", pa.string()), ("tier", pa.string()), ("member", pa.string()),
    ("member_path", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string()), ("content", pa.binary()),
])


def zip_members(blob: bytes) -> Iterator[tuple[str, str, bytes]]:
    """(base name, member path, content) of each non-directory member, one at a time.

    Nothing for an archive with an unreadable member: all members are tested first, in small pieces.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(blob))
        readable = archive.testzip() is None
    except (zipfile.BadZipFile, zlib.error, OSError, EOFError, NotImplementedError, RuntimeError):
        return
    if readable:
        for info in archive.infolist():
            if not info.is_dir():
                yield info.filename.rsplit("/", 1)[-1], info.filename, archive.read(info)


def expand_zip_batches(batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: one output row per archive member, in batches of about `batch_bytes` or one larger member."""
    rows, held = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            source, path, tier, blob = (batch.column(c)[i].as_py() for c in ("source_id", "path", "tier", "content"))
            for member, member_path, data in zip_members(blob or b""):
                if rows and held + len(data) > batch_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
                    rows, held = [], 0
                rows.append(dict(zip(_ARROW_SCHEMA.names, (source, path, tier, member, member_path, len(data), hashlib.sha256(data).hexdigest(), data))))
                held += len(data)
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
