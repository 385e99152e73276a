"""Read and write GeoParquet 1.1 layers, which map viewers can georeference automatically.

Each file's footer metadata declares the geometry column, its type and its CRS. Spark's writer cannot add custom footer
metadata, so each task writes its partition through Arrow. Spark reads the output as ordinary Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegralType

from wayweave.functions.geometry import UNITS_PER_DEGREE
from wayweave.functions.well_known import from_wkb, point_from_wkb, point_to_wkb, to_wkb
from wayweave.session import run_concurrently
from wayweave.sources.export import current_edition, new_edition
from wayweave.sources.files import new_file, open_file, list_table_files
from wayweave.sources.filesystem import HadoopFolder
from wayweave.sources.store import Store

# EPSG:4326 in PROJJSON. GeoParquet always stores longitude first, regardless of the CRS axis order.
_WGS84 = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Geodetic latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
            {
                "name": "Geodetic longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}
# Bounding box fields and their axes. Readers use these fields to skip row groups.
_BBOX_FIELD_AXES = {"xmin": "lon", "ymin": "lat", "xmax": "lon", "ymax": "lat"}
_EXPORT_NAME = "geoparquet"


@dataclass(frozen=True)
class Layer:
    """The features and geometry metadata of an exported layer."""

    features: DataFrame
    geometry_column: str
    geometry_type: str
    srid: int

    def with_points(self) -> DataFrame:
        """Return the features with their geometry decoded into a ``points`` array of ``lon, lat`` in degrees."""
        if self.geometry_type == "LineString":
            return self.features.withColumn("points", from_wkb(self.geometry_column))
        decoded = self.features.withColumn(
            "points", point_from_wkb(self.geometry_column)
        )
        return decoded.withColumn(
            "points", F.expr("IF(points IS NULL, NULL, array(points))")
        )


def export_georeferenced(export: Store, layers: Mapping[str, DataFrame]) -> str:
    """Replace the store's GeoParquet export with one folder per layer, and return the export path.

    Accepts any table with a ``geom`` column, such as vertices, edges, routes or watersheds. ``geom`` is a nullable
    point or line, in integer coordinate units or as doubles in degrees. It is replaced by ``geometry`` and ``bbox``;
    all other columns are preserved.
    """
    with new_edition(export, _EXPORT_NAME) as folder:
        run_concurrently(
            export.spark,
            *(
                partial(_write_layer, df, f"{folder}/{name}")
                for name, df in layers.items()
            ),
        )
    return folder


def read_georeferenced(export: Store, name: str) -> Layer:
    """Read a layer from the store's current export, taking its geometry metadata from the Parquet footer."""
    features = export.spark.read.parquet(
        f"{current_edition(export, _EXPORT_NAME)}/{name}"
    )
    with open_file(list_table_files(features)[0]) as file:
        geo_meta = json.loads(pq.read_metadata(file).metadata[b"geo"])
    column_meta = geo_meta["columns"][geo_meta["primary_column"]]
    return Layer(
        features,
        geo_meta["primary_column"],
        *column_meta["geometry_types"],
        column_meta["crs"]["id"]["code"],
    )


def _write_layer(rows: DataFrame, folder: str) -> None:
    geom_type = rows.schema["geom"].dataType
    is_line = isinstance(geom_type, ArrayType)
    is_fixed_point = isinstance(
        (geom_type.elementType if is_line else geom_type)["lon"].dataType, IntegralType
    )
    bound_template = "array_{}(geom.{})" if is_line else "geom.{1}"
    scale = UNITS_PER_DEGREE if is_fixed_point else 1
    bbox_fields = ", ".join(
        f"{bound_template.format(name[1:], axis)} / {scale}D AS {name}"
        for name, axis in _BBOX_FIELD_AXES.items()
    )
    bbox = F.expr(f"IF(geom IS NULL, NULL, struct({bbox_fields}))")
    features = rows.withColumns(
        {"geometry": to_wkb() if is_line else point_to_wkb(), "bbox": bbox}
    ).drop("geom")

    column_meta = {
        "encoding": "WKB",
        "geometry_types": ["LineString" if is_line else "Point"],
        "crs": _WGS84,
        "covering": {"bbox": {field: ["bbox", field] for field in _BBOX_FIELD_AXES}},
    }
    geo_meta = {
        "version": "1.1.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_meta},
    }
    schema = to_arrow_schema(features.schema.toNullable()).with_metadata(
        {"geo": json.dumps(geo_meta)}
    )
    uri = HadoopFolder(rows.sparkSession, folder).create()
    if not features.mapInArrow(
        partial(_write_partition, uri, schema), "partition bigint"
    ).count():
        _write_file(uri, 0, schema, ())


def _write_partition(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a non-empty partition to one file. Task retries overwrite the same file."""
    for first_batch in batches:
        partition_id = TaskContext.get().partitionId()
        _write_file(uri, partition_id, schema, chain([first_batch], batches))
        yield pa.record_batch({"partition": [partition_id]})


def _write_file(
    uri: str, partition_id: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> None:
    with new_file(f"{uri}/part-{partition_id:05d}.parquet") as stream, pq.ParquetWriter(
        stream, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch.cast(schema))
