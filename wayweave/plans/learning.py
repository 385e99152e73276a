"""Jobs that impute missing road attributes with models trained on labelled roads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions import tags as T
from wayweave.functions.geometry import planar_length
from wayweave.operators import naive_bayes
from wayweave.operators.profiles import ROUTING, stage_lines
from wayweave.scratch import materialize
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map

# Inclusive range of speed limits, in km/h, accepted as labels.
PLAUSIBLE_SPEEDS = (1, 200)


@dataclass(frozen=True)
class PredictionTarget:
    """A road attribute to predict.

    ``known`` extracts the label from a way's tags. ``gives_it_away`` is a SQL predicate on ``key``
    matching the tags to exclude to prevent label leakage. ``decide`` converts scores to a
    prediction. ``quality`` is the evaluation metric, a SQL aggregate over ``known`` and ``predicted``.
    """

    known: Callable[[Column], Column]
    gives_it_away: str
    decide: Callable[[], Column]
    quality: str


def _speed_label(tags: Column) -> Column:
    speed = T.parse_speed(tags["maxspeed"])
    return F.when(speed.between(*PLAUSIBLE_SPEEDS), speed)


def _predict_speed() -> Column:
    return F.coalesce(naive_bayes.median_label(), F.lit(T.DEFAULT_SPEED)).cast("double")


def _road_class_label(tags: Column) -> Column:
    return F.when(
        T.has_tag(tags, "highway", [name for name in T.HIGHWAYS if name != "road"]),
        tags["highway"],
    )


SPEED = PredictionTarget(
    _speed_label,
    "key LIKE 'maxspeed%'",
    _predict_speed,
    "avg(abs(predicted - known)) AS mean_absolute_error",
)
ROAD_CLASS = PredictionTarget(
    _road_class_label,
    "key = 'highway'",
    naive_bayes.likeliest_label,
    "avg(int(predicted <=> known)) AS accuracy",
)


def predict_missing_speeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a speed limit for every road, and write the model and its held-out error."""
    predictions = train(Store(spark, output), *read_map(spark, data_dir), SPEED)
    return predictions.toDF("osm_id", "known_speed", "predicted_speed")


def predict_road_class(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a highway class for every road, and write the model and its held-out accuracy."""
    predictions = train(Store(spark, output), *read_map(spark, data_dir), ROAD_CLASS)
    return predictions.toDF("osm_id", "known_class", "predicted_class")


def train(
    store: Store, nodes: DataFrame, ways: DataFrame, target: PredictionTarget
) -> DataFrame:
    """Fit the model, write ``model``, ``predictions`` and ``held_out_quality``, and return the predictions.

    Predictions are held out: no road is scored by a model trained on its own label.
    """
    examples = materialize(_build_examples(nodes, ways, target))
    with store.transaction() as transaction:
        models = transaction.replace("model", naive_bayes.fit(examples))
        predictions = transaction.replace(
            "predictions", _predict(examples, models, target, held_out=True)
        )
        metrics = predictions.filter("known IS NOT NULL").selectExpr(
            "count(*) AS n_labelled", target.quality
        )
        transaction.replace("held_out_quality", metrics)
    return predictions


def apply_stored_model(
    store: Store, nodes: DataFrame, ways: DataFrame, target: PredictionTarget
) -> DataFrame:
    """Score the roads of a newer map with the model saved by :func:`train`, returning ``osm_id, known, predicted``."""
    return _predict(
        materialize(_build_examples(nodes, ways, target)),
        store.read("model"),
        target,
        held_out=False,
    )


def _build_examples(
    nodes: DataFrame, ways: DataFrame, target: PredictionTarget
) -> DataFrame:
    """Build each road's label and features: non-leaking tag keys and key-value pairs, binned length and point count."""
    feature_tags_expr = (
        f"map_entries(map_filter(tags, (key, value) -> NOT ({target.gives_it_away})))"
    )
    features_expr = f"""array_distinct(concat(
        flatten(transform({feature_tags_expr}, tag -> array('key ' || tag.key, 'tag ' || tag.key || '=' || tag.value))),
        array('length ' || floor(log2(length)), 'points ' || floor(2 * log2(size(geom))))))"""
    return (
        stage_lines(nodes, ways, [ROUTING], with_tags=True)
        .withColumns({"label": target.known(F.col("tags")), "length": planar_length()})
        .selectExpr("osm_id AS id", "label", f"{features_expr} AS features")
    )


def _predict(
    examples: DataFrame, models: DataFrame, target: PredictionTarget, held_out: bool
) -> DataFrame:
    scored = examples.join(naive_bayes.score(examples, models, held_out), "id", "left")
    return scored.withColumn("predicted", target.decide()).selectExpr(
        "id AS osm_id", "label AS known", "predicted"
    )
