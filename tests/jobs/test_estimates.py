import statistics
from collections import Counter, defaultdict

from tests.helpers import assert_rows_equal, close, job
from tests.model import graphs, networks
from tests.model.world import build_undirected_graph
from wayweave.plans import estimates, learning

# The models need a few hundred labelled ways for the accuracy checks to be meaningful.
MORE_WORLDS = ["sf0.01"]


@job(estimates.approx_edge_length_quantiles)
def test_length_quantiles(report, world):
    lengths = {
        name: sorted(world.map.network(name).metres.values())
        for name in networks.ALL_PROFILE_NAMES
    }
    expected = [
        (name, pct, len(values))
        for name, values in lengths.items()
        if values
        for pct in (10, 50, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in report], expected)
    for row in report:
        ranks = [
            rank
            for rank, length in enumerate(lengths[row.network], 1)
            if close(row.length_m, length)
        ]
        assert (
            min(abs(rank - row.n_edges * row.pct / 100) for rank in ranks)
            <= 0.005 * row.n_edges + 1
        )


@job(estimates.approx_tag_statistics)
def test_tag_statistics(report, world):
    tag_usage = defaultdict(list)
    for element_type, elements in (("node", world.map.nodes), ("way", world.map.ways)):
        for element in elements.values():
            for key, value in element.tags.items():
                tag_usage[element_type, key].append((value, element.user_id))
    assert_rows_equal(
        [row[:3] for row in report],
        [(*key, len(occurrences)) for key, occurrences in tag_usage.items()],
    )
    for row in report:
        for estimate, values in zip(row[3:], zip(*tag_usage[row[:2]])):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@job(estimates.approx_route_costs, cut="routing")
def test_route_estimates_are_tight_upper_bounds(report, world):
    graph = build_undirected_graph(world.map.network("routing").metres)
    exact_costs = {
        trial: graphs.shortest_path_cost(graph, *pair)
        for trial, pair in world.requests.items()
    }
    assert_rows_equal(
        [row[:3] for row in report],
        [
            (trial, *pair)
            for trial, pair in world.requests.items()
            if exact_costs[trial]
        ],
    )
    assert all(
        1 - 1e-7 <= row.estimate_m / exact_costs[row.trial] <= 1.2 + 1e-7
        for row in report
    )
    assert len({(frozenset(row[1:3]), row.estimate_m) for row in report}) == len(
        {frozenset(row[1:3]) for row in report}
    )


@job(estimates.approx_edge_betweenness)
def test_edge_betweenness(report, world):
    lengths = world.map.network("routing").length
    graph = build_undirected_graph(lengths)
    components = graphs.islands(edge[2:] for edge in lengths)
    component_sizes = Counter(components.values())
    min_counts, max_counts = graphs.path_counts(graph)
    assert_rows_equal([row[:4] for row in report], lengths)
    for row in report:
        n_pairs = max(
            component_sizes[components[row.source]]
            * (component_sizes[components[row.source]] - 1),
            1,
        )
        assert (
            min_counts[row[:4]] / n_pairs - 0.05
            <= row.share
            <= min(1, max_counts[row[:4]] / n_pairs + 0.05)
        )
        assert max_counts[row[:4]] or row.share == 0


@job(learning.predict_missing_speeds)
def test_speed_model_outperforms_median_baseline(report, world):
    speeds = {
        way_id: networks.parse_speed(way.tags.get("maxspeed", ""))
        for way_id, way in world.map.network("routing").ways.items()
    }
    assert_rows_equal(
        [row[:2] for row in report],
        [
            (way_id, speed if 1 <= speed <= 200 else None)
            for way_id, speed in speeds.items()
        ],
    )
    assert all(1 <= row.predicted_speed <= 200 for row in report)
    labelled_rows = [row for row in report if row.known_speed]
    if len(labelled_rows) >= 300:
        median = statistics.median(row.known_speed for row in labelled_rows)
        total_abs_error = sum(
            abs(row.predicted_speed - row.known_speed) for row in labelled_rows
        )
        assert total_abs_error <= 0.7 * sum(
            abs(median - row.known_speed) for row in labelled_rows
        )


@job(learning.predict_road_class)
def test_road_classifier_outperforms_majority_baseline(report, world):
    classes = {
        way_id: way.tags.get("highway")
        for way_id, way in world.map.network("routing").ways.items()
    }
    labels = {
        way_id: name
        for way_id, name in classes.items()
        if name in networks.HIGHWAYS[1:]
    }
    assert_rows_equal(
        [row[:2] for row in report],
        [(way_id, labels.get(way_id)) for way_id in classes],
    )
    assert {row.predicted_class for row in report} <= set(labels.values())
    if len(labels) >= 300:
        n_misclassified = sum(
            row.known_class not in (None, row.predicted_class) for row in report
        )
        assert n_misclassified <= 0.85 * (
            len(labels) - max(Counter(labels.values()).values())
        )
