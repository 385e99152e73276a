"""Jobs that ingest downloaded map extracts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions.tags import format_tags
from wayweave.operators.network import (
    Network,
    write_profile_networks,
    write_road_network,
    write_rule_networks,
)
from wayweave.operators.profiles import GENERAL_PROFILES, Profile
from wayweave.plans.builds import ROAD_EDGE_COLUMNS, build_edge_report
from wayweave.session import run_concurrently
from wayweave.sources.extracts import Extracts, decode_files, decode_mixed_files
from wayweave.sources.files import write_files, list_files
from wayweave.sources.store import Store
from wayweave.sources.tables import read_table


def import_map(
    store: Store, input_dir: str, file_format: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``map_nodes``, ``map_ways`` and ``damaged_files`` tables from a directory of map files.

    If no format is given, files ending in ``.pbf`` are read as ``pbf`` and all others as ``xml``.
    """
    files = list_files(store.spark, input_dir)
    extracts = (
        decode_files(files, file_format) if file_format else decode_mixed_files(files)
    )
    tables = {
        "map_nodes": extracts.nodes,
        "map_ways": extracts.ways,
        "damaged_files": extracts.damaged,
    }
    with store.transaction() as transaction:
        nodes, ways, _ = run_concurrently(
            store.spark,
            *(partial(transaction.replace, *table) for table in tables.items()),
        )
    return nodes, ways


def import_networks(
    store: Store, input_dir: str, file_format: str | None, profiles: Sequence[Profile]
) -> Network:
    """Import a directory of map files and write a general network for each profile."""
    return write_profile_networks(
        store, *import_map(store, input_dir, file_format), profiles
    )


def import_rule_networks(
    store: Store, input_dir: str, rules: DataFrame, file_format: str | None = None
) -> Network:
    """Import a directory of map files and write a network for each profile in the rule table."""
    return write_rule_networks(store, *import_map(store, input_dir, file_format), rules)


def import_road_network(
    store: Store, input_dir: str, file_format: str | None, corrected: bool = False
) -> Network:
    """Import a directory of map files and write the road network."""
    return write_road_network(
        store, *import_map(store, input_dir, file_format), corrected=corrected
    )


def import_custom_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the XML and PBF extracts together, write a network per profile in the rule table, and return the edge report."""
    store = Store(spark, output)
    rules = read_table(spark, data_dir, "profile_rules")
    return build_edge_report(
        import_rule_networks(
            store, write_download_files(store, data_dir, "xml", "pbf"), rules
        ).edges
    )


def import_pbf_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the PBF extracts, write the walking, waterway and power networks, and return the edge report."""
    store = Store(spark, output)
    return build_edge_report(
        import_networks(
            store, write_download_files(store, data_dir, "pbf"), "pbf", GENERAL_PROFILES
        ).edges
    )


def import_xml_routing_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the XML extracts, write the standard road network, and return its edges."""
    store = Store(spark, output)
    network = import_road_network(
        store, write_download_files(store, data_dir, "xml"), "xml"
    )
    return network.edges.selectExpr(*ROAD_EDGE_COLUMNS)


def read_pbf_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the PBF extracts, then write and return the latest version of each node and way."""
    return _import_and_list(Store(spark, output), data_dir, "pbf")


def read_xml_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the XML extracts, then write and return the latest version of each node and way."""
    return _import_and_list(Store(spark, output), data_dir, "xml")


def audit_extract_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit each extract independently, reporting its readability, element counts, missing way nodes and bounds.

    Unreadable files are recorded in ``damaged_files`` with the failure reason.
    """
    store = Store(spark, output)

    def audit_format(file_format: str) -> DataFrame:
        extracts = decode_files(
            list_files(spark, write_download_files(store, data_dir, file_format)),
            file_format,
        )
        damaged_files = store.namespace(file_format).replace(
            "damaged_files", extracts.damaged
        )
        count_columns = ("n_nodes", "n_ways", "n_relations", "n_missing")
        return (
            read_table(spark, data_dir, f"{file_format}_extracts")
            .join(damaged_files, "file_id", "left")
            .join(_summarize_files(extracts), "file_id", "left")
            .selectExpr(
                f"'{file_format}' AS file_format",
                "file_id",
                "reason IS NULL AS readable",
                *(
                    f"IF(reason IS NULL, coalesce({column}, 0), NULL) AS {column}"
                    for column in count_columns
                ),
                "bounds.*",
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, partial(audit_format, "xml"), partial(audit_format, "pbf")
        ),
    )


def write_download_files(store: Store, data_dir: str, *file_formats: str) -> str:
    """Write the extracts of the given formats to a new staging directory in the store and return its path."""
    staging_dir = f"{store.location}/downloads/{uuid.uuid4().hex}"
    for file_format in file_formats:
        write_files(
            read_table(store.spark, data_dir, f"{file_format}_extracts"),
            staging_dir,
            file_format,
        )
    return staging_dir


def _import_and_list(store: Store, data_dir: str, file_format: str) -> DataFrame:
    nodes, ways = import_map(
        store, write_download_files(store, data_dir, file_format), file_format
    )
    return (
        nodes.selectExpr("'node' AS element", "*")
        .unionByName(ways.selectExpr("'way' AS element", "*"), allowMissingColumns=True)
        .withColumn("tags", format_tags())
        .selectExpr(
            "element",
            "id",
            "file_id",
            "version",
            "lon",
            "lat",
            "array_join(nodes, ',') AS nodes",
            "tags",
        )
    )


def _summarize_files(extracts: Extracts) -> DataFrame:
    missing_node_counts = (
        extracts.copies.selectExpr(
            "file_id",
            "element",
            "explode(IF(element = 'node', array(id), nodes)) AS node",
        )
        .groupBy("file_id", "node")
        .agg(F.expr("bool_and(element = 'way') AS is_missing"))
        .groupBy("file_id")
        .agg(F.expr("count_if(is_missing) AS n_missing"))
    )
    bounds_sql = "struct(min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat) AS bounds"
    count_exprs = (
        F.expr(f"count_if(element = '{element}') AS n_{element}s")
        for element in ("node", "way", "relation")
    )
    return (
        extracts.copies.groupBy("file_id")
        .agg(*count_exprs, F.expr(bounds_sql))
        .join(missing_node_counts, "file_id", "left")
    )
