"""Sum weights along parent links by pointer jumping, in O(log depth) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.scratch import materialize_and_count, release


def sum_to_root(forest: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Replace each ``node``'s ``weight`` with the sum over itself and all its ancestors.

    ``parent`` is null for roots and is dropped from the result. Each group defined by ``group_keys`` is
    treated as a separate forest.
    """
    forest, n_pending = materialize_and_count(forest, where="parent IS NOT NULL")
    while n_pending:
        parents = forest.selectExpr(
            *group_keys,
            "node AS parent",
            "parent AS grandparent",
            "weight AS weight_above",
        )
        updated = (
            forest.filter("parent IS NOT NULL")
            .join(parents, [*group_keys, "parent"])
            .withColumns(
                {
                    "parent": F.col("grandparent"),
                    "weight": F.expr("weight + weight_above"),
                }
            )
            .drop("grandparent", "weight_above")
        )
        previous_forest = forest
        forest, n_pending = materialize_and_count(
            forest.filter("parent IS NULL").unionByName(updated),
            where="parent IS NOT NULL",
        )
        release(previous_forest)
    return forest.drop("parent")
