import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.model import files
from tests.model.odd_tables import write_tables
from wayweave.catalog import JOBS
from wayweave.cli import main
from wayweave.operators.network import read_network
from wayweave.sources.store import Store


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("wayweave.cli.build_session", lambda: spark)


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_import_stores_network_from_input_directory(spark, tmp_path, capsys):
    elements = [files.element("node", key, 1, 9000 * key, 0) for key in (1, 2)]
    elements.append(
        files.element(
            "way", 5, 1, nodes=[1, 2], tags={"highway": "primary", "oneway": "yes"}
        )
    )
    (tmp_path / "town.osm").write_text(files.write_xml(elements))
    main(
        [
            "import",
            "corrected_routing",
            str(tmp_path),
            str(tmp_path / "roads"),
            "--format",
            "xml",
        ]
    )
    assert "edges: 1 rows" in capsys.readouterr().out
    (edge,) = read_network(Store(spark, str(tmp_path / "roads"))).edges.collect()
    assert (edge.tag_id, edge.cost, edge.reverse_cost) == (106, 0.0009, -0.0009)


def test_watersheds_are_exported_from_store_without_reimporting(
    spark, tmp_path, capsys
):
    downloads_dir = tmp_path / "downloads"
    network_dir = str(tmp_path / "rivers")
    export_dir = str(tmp_path / "export")
    downloads_dir.mkdir()
    nodes = [
        files.element("node", key, 1, 9000 * key, -5, tags={"ref": str(key)})
        for key in (1, 2, 3)
    ]
    ways = [
        files.element("way", key, 1, nodes=[key, key + 1], tags={"waterway": "river"})
        for key in (1, 2)
    ]
    (downloads_dir / "nodes.pbf").write_bytes(files.write_pbf(nodes))
    (downloads_dir / "ways.osm").write_text(
        files.write_xml([files.element("node", 1, 1, 0, 0), *ways])
    )
    write_tables(tmp_path, {"profile_rules": [(1, "waterway", True, "waterway", None)]})
    main(
        [
            "import",
            "custom",
            str(downloads_dir),
            network_dir,
            "--rules",
            str(tmp_path / "profile_rules.parquet"),
        ]
    )
    imported_tables = Store(spark, network_dir).snapshot().tables

    main(["watersheds", network_dir, export_dir, "2", "777"])
    output_dir = Path(capsys.readouterr().out.splitlines()[-1])
    edges, vertices = (
        [
            row
            for path in (output_dir / layer).glob("*.csv")
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        for layer in ("edges", "vertices")
    )
    expected_wkt = "LINESTRING(0.0009000 -0.0000005,0.0018000 -0.0000005)"
    assert [(row["root"], row["wkt"], row["tags_json"]) for row in edges] == [
        ("2", expected_wkt, '{"waterway":"river"}')
    ]
    assert sorted(row["tags_json"] for row in vertices) == [
        '{"ref":"1"}',
        '{"ref":"2"}',
    ]
    assert Store(spark, network_dir).snapshot().tables == imported_tables

    main(["catchments", network_dir, export_dir, "3"])
    catchments = pq.read_table(Path(capsys.readouterr().out.strip(), "catchments"))
    assert (
        sorted(catchments["osm_id"].to_pylist()) == [1, 2]
        and b"geo" in catchments.schema.metadata
    )
    main(["layers", network_dir, export_dir])
    assert len(pq.read_table(Path(capsys.readouterr().out.strip(), "vertices"))) == 3
