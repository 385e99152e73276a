from tests.helpers import assert_rows_equal, create_map_tables, rows_of
from wayweave.operators import naive_bayes
from wayweave.operators.graph import routes
from wayweave.operators.graph.overlay import build_overlay
from wayweave.plans import learning
from wayweave.sources.store import Store


def test_path_steps_end_with_destination_row(spark):
    edges = spark.createDataFrame(
        [(10, 1, 2, 1.0, None, 0), (11, 3, 2, 9.0, 2.0, 0), (12, 1, 3, 4.0, 4.0, 0)],
        "edge bigint, source bigint, target bigint, cost double, reverse_cost double, place bigint",
    )
    requests = spark.createDataFrame(
        [(7, 1, 3), (8, 1, 1)], "trial bigint, from_node bigint, to_node bigint"
    )
    steps = routes.explode_path_steps(
        routes.shortest_paths(build_overlay(edges), requests), "trial"
    )
    assert_rows_equal(
        rows_of(steps),
        [(7, 1, 1, 10, 1.0, 0.0), (7, 2, 2, 11, 2.0, 1.0), (7, 3, 3, -1, 0.0, 3.0)],
    )


def test_held_out_scoring_has_no_label_leakage(spark):
    def compute_held_out_scores(label):
        rows = [(key, key % 2, [f"parity {key % 2}"]) for key in range(1, 60)] + [
            (0, label, ["parity 0"])
        ]
        examples = spark.createDataFrame(
            rows, "id bigint, label int, features array<string>"
        )
        return rows_of(
            naive_bayes.score(
                examples, naive_bayes.fit(examples), held_out=True
            ).filter("id = 0")
        )

    assert compute_held_out_scores(0) == compute_held_out_scores(77) != []


def test_stored_model_scores_new_map_data(spark, tmp_path):
    positions = {1: (0, 0), 2: (9000, 0)}
    speed_limits = {"motorway": "120", "service": "20"}
    samples = [*speed_limits.items()] * 20
    ways = {
        way_id: ([1, 2], {"highway": highway, "maxspeed": limit})
        for way_id, (highway, limit) in enumerate(samples)
    }
    learning.train(
        Store(spark, str(tmp_path)),
        *create_map_tables(spark, positions, ways),
        learning.SPEED,
    )

    store = Store(spark, str(tmp_path))
    new_ways = {
        1: ([1, 2], {"highway": "motorway", "never": "seen"}),
        2: ([2, 1], {"highway": "service", "maxspeed": "90"}),
    }
    predictions = learning.apply_stored_model(
        store, *create_map_tables(spark, positions, new_ways), learning.SPEED
    )
    assert_rows_equal(rows_of(predictions), [(1, None, 120.0), (2, 90, 20.0)])
    assert_rows_equal(rows_of(store.read("held_out_quality")), [(40, 0.0)])
