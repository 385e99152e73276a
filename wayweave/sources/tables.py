"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TAGS_DDL = "tags map<string,string>"
_EDIT_DDL = "edited_at timestamp, user_id bigint"
_CHANGE_DDL = "change_id bigint, id bigint, version int, op string"
_FILE_DDL = "file_id bigint, file_name string, fetched_at timestamp"

SCHEMAS = {
    "map_nodes": f"id bigint, lon int, lat int, {_TAGS_DDL}, version int, {_EDIT_DDL}",
    "map_ways": f"id bigint, nodes array<bigint>, {_TAGS_DDL}, version int, {_EDIT_DDL}",
    "node_changes": f"{_CHANGE_DDL}, lon int, lat int, {_TAGS_DDL}, {_EDIT_DDL}, received_at timestamp",
    "way_changes": f"{_CHANGE_DDL}, nodes array<bigint>, {_TAGS_DDL}, {_EDIT_DDL}, received_at timestamp",
    "xml_extracts": f"{_FILE_DDL}, body string",
    "pbf_extracts": f"{_FILE_DDL}, body binary",
    "legacy_vertices": "id bigint, osm_id bigint, lon double, lat double",
    "legacy_edges": (
        "gid bigint, osm_id bigint, source bigint, target bigint, cost double, "
        "reverse_cost double, cost_s double, reverse_cost_s double, the_geom binary"
    ),
    "route_requests": (
        "trial bigint, from_node bigint, to_node bigint, requested_at timestamp, received_at timestamp"
    ),
    "search_roots": "root bigint, kind string, title string",
    "search_boxes": "box_id bigint, min_lon int, min_lat int, max_lon int, max_lat int",
    "profile_rules": "rule_id bigint, profile string, accepts boolean, tag_key string, tag_value string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate a table against its declared schema and return it as stored.

    Without this check, a missing column would be read as nulls.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df


def read_map(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the nodes and ways of the map snapshot without deduplicating them."""
    return read_table(spark, data_dir, "map_nodes"), read_table(
        spark, data_dir, "map_ways"
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct route requests as ``trial, from_node, to_node``, one row per trial."""
    return (
        read_table(spark, data_dir, "route_requests")
        .select("trial", "from_node", "to_node")
        .distinct()
    )


def read_roots(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the distinct non-null node ids (``root``) of the search roots that exactly match ``kind``."""
    roots = read_table(spark, data_dir, "search_roots")
    return (
        roots.filter(roots.kind == kind)
        .filter("root IS NOT NULL")
        .select("root")
        .distinct()
    )
