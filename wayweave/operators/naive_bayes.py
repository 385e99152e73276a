"""A naive Bayes model over text features, with out-of-fold predictions for every labelled row.

The model is a table of counts, so a single aggregation trains the full model and the model for
every cross-validation fold, and a model can be saved like any other table.
Examples have a unique ``id``, an array of distinct ``features`` and a nullable ``label``;
labels come from a small fixed set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.operators.skew import salted_join

N_FOLDS = 5
# Id of the model trained on all folds.
FULL_MODEL = N_FOLDS

# Features with fewer occurrences are ignored.
_MIN_COUNT = 5
# Pseudo-count that shrinks each label's feature rate towards the overall rate.
_SMOOTHING = 5
# A constant feature added to every example; its weights are the class priors.
_BIAS_FEATURE = "''"
_FOLD_EXPR = f"int(pmod(xxhash64(id), {N_FOLDS}))"
_EXPLODE_FEATURES_EXPR = f"explode(array_append(features, {_BIAS_FEATURE})) AS feature"


def fit(examples: DataFrame) -> DataFrame:
    """Train all models and return ``model, feature, labels, weights``. Model ``k`` holds out fold ``k``."""
    counts = (
        examples.filter("label IS NOT NULL")
        .selectExpr("label", f"{_FOLD_EXPR} AS fold", _EXPLODE_FEATURES_EXPR)
        .groupBy("feature", "label", "fold")
        .count()
        .selectExpr(
            "*", f"explode(array_remove(sequence(0, {FULL_MODEL}), fold)) AS model"
        )
        .groupBy("model", "feature", "label")
        .agg(F.expr("sum(count) AS n"))
        .groupBy("model", "feature")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(label, n)))) AS counts"
            ),
        )
    )
    priors = counts.filter(f"feature = {_BIAS_FEATURE}").selectExpr(
        "model", "total AS n_examples", "counts AS sizes"
    )
    likelihood_expr = f"(coalesce(counts[label], 0) + {_SMOOTHING} * total / n_examples) / (sizes[label] + {_SMOOTHING})"
    weights_expr = f"transform(map_keys(sizes), label -> ln(IF(feature = {_BIAS_FEATURE}, sizes[label], {likelihood_expr})))"
    return (
        counts.filter(f"total >= {_MIN_COUNT} OR feature = {_BIAS_FEATURE}")
        .join(priors, "model")
        .selectExpr(
            "model",
            "feature",
            f"IF(feature = {_BIAS_FEATURE}, map_keys(sizes), NULL) AS labels",
            f"{weights_expr} AS weights",
        )
    )


def score(examples: DataFrame, models: DataFrame, held_out: bool) -> DataFrame:
    """Return ``id``, the ``labels`` in ascending order and their ``odds`` relative to the most likely label.

    With ``held_out``, a labelled example is scored by the model that held out its fold; everything
    else is scored by the full model. A model without training rows produces no predictions.
    """
    model_expr = (
        f"IF(label IS NULL, {FULL_MODEL}, {_FOLD_EXPR})"
        if held_out
        else str(FULL_MODEL)
    )
    examples = examples.selectExpr("id", f"{model_expr} AS model", "features")
    # The priors are small enough to broadcast: one row per model.
    priors = F.broadcast(models.filter(f"feature = {_BIAS_FEATURE}"))
    feature_weights = (
        evidence(examples, models)
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(weights)) AS parts"))
    )
    log_scores_expr = "aggregate(coalesce(parts, array()), weights, (sums, part) -> zip_with(sums, part, (a, b) -> a + b))"
    return (
        examples.join(priors, "model")
        .join(feature_weights, "id", "left")
        .selectExpr("id", "labels", f"{log_scores_expr} AS scores")
        .selectExpr(
            "id",
            "labels",
            "transform(scores, score -> exp(score - array_max(scores))) AS odds",
        )
    )


def evidence(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Return ``id, weights`` for each example feature in its ``model``. Salted, as common features skew the join."""
    features = examples.selectExpr("id", "model", "explode(features) AS feature")
    return salted_join(features, models, ["model", "feature"], spread_by="id").select(
        "id", "weights"
    )


def likeliest_label() -> Column:
    """Return the label that minimizes the expected misclassification rate, given the output of :func:`score`."""
    return F.expr("element_at(labels, int(array_position(odds, 1D)))")


def median_label() -> Column:
    """Return the label that minimizes the expected absolute error, given the output of :func:`score`."""
    return F.expr("""aggregate(
            odds,
            struct(aggregate(odds, 0D, (total, share) -> total + share) / 2 AS remaining, 0 AS place),
            (state, share) -> IF(state.remaining > 0,
                struct(state.remaining - share AS remaining, state.place + 1 AS place), state),
            state -> element_at(labels, state.place))""")
