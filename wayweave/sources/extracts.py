"""Read folders of PBF or XML map files into node and way tables.

Large files are divided into byte-range splits, and the splits of all files are distributed across
tasks. Each split is decoded once. A file with any corrupt data is excluded entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayweave.operators.versions import get_latest_records
from wayweave.scratch import materialize, materialize_and_count
from wayweave.session import SPLIT_BYTES, run_concurrently, compute_task_count
from wayweave.sources import osm_xml, pbf
from wayweave.sources.elements import EMPTY_FILE_REASON, FileSplit
from wayweave.sources.files import list_files, open_file

_IS_PBF = "endswith(path, '.pbf')"
# Deduplication precedence: highest version, then PBF over XML, then latest file, then last position in the file.
DEDUP_RANK = f"struct(coalesce(version, 0) AS version, {_IS_PBF} AS is_pbf, file_id, path, part_start, position)"

_FORMATS = {"pbf": pbf, "xml": osm_xml}
_SPLIT_SCHEMA = "path string, part_start bigint, part_end bigint"
_DECODED_BASE_SCHEMA = (
    "path string, part_start bigint, position bigint, reason string, element string"
)
_FILE_ID_EXPR = (
    r"try_cast(regexp_extract(path, '/(-?[0-9]+)[.][^/]*$') AS bigint) AS file_id"
)
_PROVENANCE_COLUMNS = ("version", "file_id", "path", "part_start", "position")
_SPLITS_PER_TASK = 32


@dataclass(frozen=True)
class Extracts:
    """The elements of all valid files before deduplication, and ``path, file_id, reason`` for each corrupt file.

    ``file_id`` is the number in a file name like ``17.pbf``, and null for other names.
    """

    copies: DataFrame
    damaged: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self._winners("node", "lon", "lat")

    @property
    def ways(self) -> DataFrame:
        return self._winners("way", "nodes")

    def _winners(self, element_type: str, *columns: str) -> DataFrame:
        records = self.copies.where(f"element = '{element_type}'").selectExpr(
            "id", *columns, "tags", *_PROVENANCE_COLUMNS
        )
        return get_latest_records(records, ["id"], DEDUP_RANK)


def read_osm_pbf(spark: SparkSession, folder: str) -> Extracts:
    return decode_files(list_files(spark, folder), "pbf")


def read_osm_xml(spark: SparkSession, folder: str) -> Extracts:
    return decode_files(list_files(spark, folder), "xml")


def decode_files(files: DataFrame, file_format: str) -> Extracts:
    """Decode the ``pbf`` or ``xml`` files in a ``path, length`` listing."""
    spark = files.sparkSession
    codec = _FORMATS[file_format]
    split_bytes = SPLIT_BYTES.read(spark)
    total_bytes, max_file_bytes = files.selectExpr(
        "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
    ).first()
    n_tasks = compute_task_count(spark, total_bytes, split_bytes * _SPLITS_PER_TASK)
    schema = StructType.fromDDL(f"{_DECODED_BASE_SCHEMA}, {codec.COLUMNS}")

    def decode_elements(splits: DataFrame) -> DataFrame:
        decode = partial(_decode_splits, codec.decode, to_arrow_schema(schema))
        return codec.elements(
            splits.repartition(n_tasks, "path", "part_start").mapInArrow(decode, schema)
        )

    splits = whole_files = files.selectExpr(
        "path", "0L AS part_start", "length AS part_end"
    )
    if max_file_bytes > split_bytes:
        large_files = whole_files.where(f"part_end > {split_bytes}").repartition(
            n_tasks, "path"
        )
        large_file_splits = large_files.mapInArrow(
            partial(_split_files, codec.split_points, split_bytes), _SPLIT_SCHEMA
        )
        splits = whole_files.where(f"part_end <= {split_bytes}").union(
            large_file_splits
        )

    elements, n_ambiguous = materialize_and_count(
        decode_elements(splits), where="element = 'unsure'"
    )
    if n_ambiguous:
        ambiguous_files = _first_failure_per_file(elements).where("element = 'unsure'")
        reread_elements = materialize(
            decode_elements(whole_files.join(ambiguous_files, "path", "left_semi"))
        )
        elements = elements.join(ambiguous_files, "path", "left_anti").unionByName(
            reread_elements
        )
    corrupt_files = materialize(
        _first_failure_per_file(elements).selectExpr("path", _FILE_ID_EXPR, "reason")
    )
    return Extracts(
        elements.join(corrupt_files, "path", "left_anti").selectExpr(
            "* EXCEPT (reason)", _FILE_ID_EXPR
        ),
        corrupt_files,
    )


def decode_mixed_files(files: DataFrame) -> Extracts:
    """Decode files with a ``.pbf`` extension as PBF, and all others as XML."""
    pbf_extracts, xml_extracts = run_concurrently(
        files.sparkSession,
        lambda: decode_files(files.where(_IS_PBF), "pbf"),
        lambda: decode_files(files.where(f"NOT {_IS_PBF}"), "xml"),
    )
    return Extracts(
        pbf_extracts.copies.unionByName(xml_extracts.copies),
        pbf_extracts.damaged.unionByName(xml_extracts.damaged),
    )


def report_empty_files(files: DataFrame) -> DataFrame:
    """Build :attr:`Extracts.damaged` rows for files that are known to be empty."""
    return files.selectExpr("path", _FILE_ID_EXPR, f"'{EMPTY_FILE_REASON}' AS reason")


def _first_failure_per_file(elements: DataFrame) -> DataFrame:
    """Return each file's first failure, since only the first failed split is known to start at a valid boundary."""
    failures = elements.where("reason IS NOT NULL").select(
        "path", "part_start", "element", "reason"
    )
    return get_latest_records(failures, ["path"], "-part_start")


def _split_files(
    split_points: Callable, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, _, size in zip(*batch.to_pydict().values()):
            with open_file(path) as file:
                starts = split_points(file, split_bytes)
            yield pa.record_batch(
                {
                    "path": [path] * len(starts),
                    "part_start": starts,
                    "part_end": [*starts[1:], size],
                }
            )


def _decode_splits(
    decode: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for columns in decode(_open_splits(batch)):
            columns |= {
                name: batch[name].take(columns["part"])
                for name in ("path", "part_start")
            }
            null_column = pa.nulls(len(columns["part"]))
            yield pa.record_batch(
                {name: columns.get(name, null_column) for name in schema.names}
            ).cast(schema)


def _open_splits(splits: pa.RecordBatch) -> Iterator[FileSplit]:
    for path, start, end in zip(*splits.to_pydict().values()):
        with open_file(path) as file:
            yield file, start, end
