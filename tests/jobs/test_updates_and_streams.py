from collections import defaultdict
from datetime import timedelta

from tests.helpers import (
    assert_rows_equal,
    assert_stored_network,
    assert_stored_routes,
    job,
    rows_of,
)
from tests.model import graphs, networks, plane
from wayweave.plans import updates
from wayweave.streaming import downloads, edits, requests


@job(updates.update_routing_network)
def test_incremental_update_matches_full_rebuild(report, world, stored):
    roads = world.edited_map.network("routing")
    expected = []
    for edge in roads.edges:
        tags = roads.ways[edge.osm_id].tags
        lengths = roads.length[edge], roads.metres[edge]
        expected.append(
            (
                *edge,
                tags.get("name"),
                networks.oneway(tags)[0],
                *lengths,
                *roads.standard_times(edge),
            )
        )
    assert len({row.gid for row in report} - {None}) == len(report)
    assert_rows_equal([row[1:] for row in report], expected)
    assert_stored_network(stored, "routing", roads, world.edited_map.nodes)


@job(updates.ways_touched_by_changes)
def test_reports_added_removed_and_altered_ways(report, world):
    before, after = (
        {
            way_id: (way.nodes, roads.lines[way_id], way.tags)
            for way_id, way in roads.ways.items()
        }
        for roads in (world.map.network("routing"), world.edited_map.network("routing"))
    )
    expected = [
        (way_id, "added" if way_id in after else "removed", None, None, None)
        for way_id in before.keys() ^ after.keys()
    ]
    for way_id in before.keys() & after.keys():
        if before[way_id] != after[way_id]:
            expected.append(
                (
                    way_id,
                    "altered",
                    *(old != new for old, new in zip(before[way_id], after[way_id])),
                )
            )
    assert_rows_equal(report, expected)


@job(edits.stream_staged_ways)
def test_stream_keeps_latest_state_per_way(report, world):
    latest = {}
    for change in sorted(
        world.table("way_changes"),
        key=lambda change: (change.version, change.change_id),
    ):
        if change.op == "delete" or change.nodes is None:
            state = ("deleted", None, None, None, None)
        elif networks.PROFILE_FILTERS["routing"](change.tags):
            state = (
                "routable",
                change.tags.get("name"),
                networks.oneway(change.tags)[0],
                *networks.parse_directional_speeds(change.tags),
            )
        else:
            state = ("other", None, None, None, None)
        latest[change.id] = (change.id, change.version, *state)
    assert_rows_equal(report, latest.values())


@job(edits.stream_edit_activity)
def test_stream_counts_late_edits_in_event_time_window(report, world, stored):
    newest_first = sorted(
        world.table("node_changes"), key=lambda change: -change.change_id
    )
    groups = defaultdict(list)
    deduplicated = {(change.id, change.version): change for change in newest_first}
    missing_event_time = [
        (*key, edit.change_id)
        for key, edit in deduplicated.items()
        if not edit.edited_at
    ]
    assert_rows_equal(
        rows_of(stored.read("untimed_edits").select("id", "version", "change_id")),
        missing_event_time,
    )
    for edit in deduplicated.values():
        if edit.edited_at:
            tile = (
                None if value is None else value // 10**7
                for value in (edit.lon, edit.lat)
            )
            is_late = edit.received_at - edit.edited_at > timedelta(hours=1)
            groups[
                edit.edited_at.replace(minute=0, second=0, microsecond=0), *tile
            ].append((edit.id, is_late))
    assert_rows_equal(
        report,
        [
            (*key, len(events), len(dict(events)), sum(late for _, late in events))
            for key, events in groups.items()
        ],
    )


@job(requests.stream_route_requests, cut="legacy")
def test_stream_emits_one_result_per_route_request(report, world, stored):
    graph, expected = world.legacy_graph("cost_s"), []
    for trial, endpoints in world.legacy_requests.items():
        seconds = graphs.shortest_path_cost(graph, *endpoints)
        conditions = {
            "invalid": None in world.requests[trial],
            "unknown": None in endpoints,
            "same": endpoints[0] == endpoints[1],
        }
        conditions |= {"unreachable": seconds is None, "routed": True}
        expected.append(
            (
                trial,
                next(status for status, applies in conditions.items() if applies),
                seconds,
            )
        )
    assert_rows_equal(report, expected)
    routed = {row.trial: row.seconds for row in report if row.status == "routed"}
    assert_stored_routes(stored, graph, world.legacy_requests, routed)


@job(downloads.stream_extract_files)
def test_file_stream_updates_way_geometries(report, world):
    imported, expected = world.imported_map("pbf"), []
    for way in imported.ways.values():
        line = networks.build_line(way.nodes, imported.positions)
        line_stats = (
            (len(line), plane.planar_length(line)) if len(line) > 1 else (None, None)
        )
        expected.append(
            (
                way.id,
                way.file_id,
                way.version,
                sum(node not in imported.nodes for node in way.nodes),
                *line_stats,
            )
        )
    assert_rows_equal(report, expected)
