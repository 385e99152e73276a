"""Write and list map files in a shared folder, and open them inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wayweave.sources.filesystem import HadoopFolder

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_files(downloads: DataFrame, folder: str, suffix: str) -> None:
    """Write each row's ``body`` to ``<folder>/<file_id>.<suffix>`` from the executors.

    Each file is written atomically, so a streaming query can safely watch the folder. A null body
    produces an empty file, and existing files are skipped.
    """
    uri = HadoopFolder(downloads.sparkSession, folder).create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(uri)
        for batch in batches:
            for file_id, body in zip(*batch.columns):
                if not filesystem.get_file_info(
                    f"{base_path}/{file_id}.{suffix}"
                ).is_file:
                    with new_file(f"{uri}/{file_id}.{suffix}") as stream:
                        stream.write(body.as_py() or b"")
            yield batch.select(["file_id"])

    file_ids = downloads.selectExpr("file_id", "binary(body) AS body").mapInArrow(
        write_partition, "file_id bigint"
    )
    file_ids.write.format("noop").mode("append").save()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files as ``path, length``. Unlike Spark's file sources, this includes empty files."""
    uri = HadoopFolder(spark, folder).uri
    filesystem, base_path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(base_path))
    data_files = [
        entry
        for entry in entries
        if entry.is_file and not entry.base_name.startswith(("_", "."))
    ]
    paths = pa.array([f"{uri}/{entry.base_name}" for entry in data_files], pa.string())
    return spark.createDataFrame(
        pa.table(
            {
                "path": paths,
                "length": pa.array([e.size for e in data_files], pa.int64()),
            }
        )
    )


def list_table_files(table: DataFrame) -> list[str]:
    """Return a stored table's input files as URIs accepted by :func:`open_file`."""
    return sorted(map(unquote, table.inputFiles()))


def open_file(uri: str) -> pa.NativeFile:
    """Open a listed file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by renaming a temporary file on completion. The parent folder must exist."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths are not percent-encoded.
    parts = urlsplit(quote(uri, safe="/:@"))
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}{parts.path}"
    )
