"""A Merkle manifest of a corpus: a root digest that commits to every row, and a short inclusion proof per row.

Every row is a leaf. The leaves of each group, such as a source, form their own tree, and the roots of those
trees (*subroots*) are the leaves of a top tree that produces the *root*. A parent's digest is the SHA-256 of its
children's digests, concatenated as lowercase hex strings.

Each level is a DataFrame of ``tree, index, digest``. It is self-joined once per sibling on a computed index, and
the first node of each set of siblings emits the parent. No step collects more than one set of siblings, so a group
that holds most of the rows does not cause skew. Texts are hashed during the scan and are never shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.operators.numbering import with_running_totals
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize, materialize_and_count, release
from wayweave.session import compute_task_count
from wayweave.sources.filesystem import HadoopFolder

_NODE_KEY = ["tree", "index"]
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: binary, after: binary>>)"
_BLOCK_ROWS = 2_000_000
_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the ``columns`` hashed into each leaf and the maximum children per parent (``arity``).

    Groups are sorted by the UTF-8 bytes of the ``group`` column, nulls first. Within a group, leaves are sorted
    in ascending order by the ``key`` column, nulls first, and then by digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    key: str = "doc_id"
    arity: int = 2

    def __post_init__(self):
        if self.arity < 2 or not self.columns:
            raise ValueError(
                "a manifest needs an arity of two or more, and a column to cover"
            )

    def entries(self, rows: DataFrame) -> DataFrame:
        """Return ``tree, key, digest`` for each row. Values are encoded as ``<bytes>:<text>``, and nulls as ``-``."""
        string_cols = [rows[name].cast("string") for name in self.columns]
        fields = (
            F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        )
        return rows.select(
            F.coalesce(
                F.concat(F.lit("="), rows[self.group].cast("string")), F.lit("")
            ).alias("tree"),
            # Wrap the key in a struct for null-safe equality.
            F.struct(rows[self.key].alias("value")).alias("key"),
            _sha256(F.concat(*fields)).alias("digest"),
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` and the levels of the group trees and the top tree, ordered from the leaves up."""

    layout: MerkleLayout
    root: str
    group_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    def proofs(self) -> DataFrame:
        """Return the key, ``leaf``, ``subroot`` and ``proof`` of every row that the manifest was built from.

        A proof has one step per level on the path to the root, holding the raw digests of the siblings
        ``before`` and ``after`` the node.
        """
        return self._proven(self.group_levels[0], _join)

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify ``rows``, returning the columns of :meth:`proofs` plus ``folded_root`` and ``verified``.

        Each row is matched to a leaf by key and digest, falling back to the first leaf with the same key. The root
        is recomputed from the row's digest and that leaf's proof, and matches only if the row is unchanged. A row
        whose key is not in the manifest gets nulls and fails verification. Columns outside the layout are ignored.
        """
        input_entries = self.layout.entries(rows).selectExpr(
            "key", "digest", "monotonically_increasing_id() AS row"
        )
        matched = input_entries = materialize(input_entries)
        leaves = self.group_levels[0]
        first_leaf = F.min(
            F.struct(*_NODE_KEY, *leaves.drop(*_NODE_KEY, "key").columns)
        )
        for match_col, join_keys in (
            ("equal", ["key", "digest"]),
            ("namesake", ["key"]),
        ):
            matched = salted_join(
                matched,
                leaves.groupBy(join_keys).agg(first_leaf.alias(match_col)),
                join_keys,
                "row",
                "left",
            )
        matched = matched.withColumn("leaf", F.coalesce("equal", "namesake"))
        matched = matched.select(
            "leaf.*", "key", "row", _to_hex(F.col("digest")).alias("shown")
        )
        matched = materialize(matched.fillna({"tree": "", "parent": -1}))
        release(input_entries)
        # Salt the join to avoid skew: any number of rows may match the same leaf or be unmatched.
        return (
            self._proven(matched, partial(salted_join, spread_by="row"), "shown")
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("shown"), F.col("proof"))
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(self.root))
            .drop("shown")
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return ``change``, ``n_added`` and ``n_removed`` for each key whose rows differ from ``previous``.

        Unlike :meth:`verify`, this also detects missing and duplicated rows. ``change`` is ``added`` or
        ``removed`` if the key has only gained or only lost rows, and ``altered`` otherwise. Null keys count as one
        key. The source text is not needed, and groups with equal subroots are skipped.
        """
        if json.dumps(asdict(self.layout)) != json.dumps(asdict(previous.layout)):
            raise ValueError("manifests with different layouts cannot be compared")

        def union_with_signs(get_rows: Callable[[Manifest], DataFrame]) -> DataFrame:
            return (
                get_rows(self)
                .withColumn("gain", F.lit(1))
                .union(get_rows(previous).withColumn("gain", F.lit(-1)))
            )

        def compute_net_changes(rows: DataFrame, *group_cols: str) -> DataFrame:
            return (
                rows.groupBy(*group_cols)
                .agg(F.sum("gain").alias("gain"))
                .filter("gain != 0")
            )

        subroots = union_with_signs(
            lambda manifest: manifest.top_levels[0].selectExpr("key AS tree", "digest")
        )
        changed_trees = materialize(
            compute_net_changes(subroots, "tree", "digest").select("tree").distinct()
        )
        leaves = union_with_signs(
            lambda manifest: manifest.group_levels[0].select("tree", "key", "digest")
        )
        change_expr = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'altered' END AS change"
        return (
            compute_net_changes(
                salted_join(leaves, changed_trees, "tree", "digest"), "key", "digest"
            )
            .groupBy("key")
            .agg(
                F.expr("sum(greatest(gain, 0)) AS n_added"),
                F.expr("sum(greatest(-gain, 0)) AS n_removed"),
            )
            .select(
                F.col("key.value").alias(self.layout.key),
                F.expr(change_expr),
                "n_added",
                "n_removed",
            )
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder so that it outlives the Spark application."""
        levels_by_tier = {"groups": self.group_levels, "top": self.top_levels}
        for tier, levels in levels_by_tier.items():
            for height, level in enumerate(levels):
                level.write.parquet(f"{folder}/{tier}/{height}")
        heights = {tier: len(levels) for tier, levels in levels_by_tier.items()}
        metadata = json.dumps(
            {"layout": asdict(self.layout), "root": self.root, "heights": heights}
        )
        HadoopFolder(self.top_levels[0].sparkSession, folder).publish_text(
            _MANIFEST_FILE, metadata
        )

    def _proven(
        self, leaves: DataFrame, join_fn: Callable[..., DataFrame], *extra_cols: str
    ) -> DataFrame:
        """Propagate proofs from the root to the leaves. Each parent joins only its own children, so no key is hot."""
        proofs = self.top_levels[-1].selectExpr(
            "*", "digest AS subroot", f"{_EMPTY_PROOF_SQL} AS proof"
        )
        for level in reversed(self.top_levels[:-1]):
            proofs = _propagate_proofs(proofs, level)
        subroots = proofs.selectExpr(
            "key AS tree", "0L AS index", "digest AS subroot", "proof", "height"
        )
        subroots = materialize(subroots)
        # Smaller groups have shorter trees, so add each subroot at its own height.
        proofs = subroots.limit(0).drop("height")
        for height in range(len(self.group_levels) - 1, 0, -1):
            internal_nodes = _propagate_proofs(
                proofs, self.group_levels[height].filter("NOT is_root")
            ).select(*proofs.columns)
            proofs = internal_nodes.union(
                subroots.filter(F.col("height") == height).drop("height")
            )
        proofs = _propagate_proofs(
            proofs.union(subroots.filter("height = 0").drop("height")), leaves, join_fn
        )
        digests = _to_hex(F.col("digest")).alias("leaf"), _to_hex(
            F.col("subroot")
        ).alias("subroot")
        return proofs.select(
            F.col("key.value").alias(self.layout.key), *digests, "proof", *extra_cols
        )


def build_manifest(rows: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Build a table's manifest, reading the table once. The result is independent of row order and partitioning.

    Any column may be null, which is distinct from empty. Duplicate rows each get a leaf, texts are hashed in
    full, and columns outside the layout are ignored. The root of an empty table is the SHA-256 of the empty string.
    """
    group_levels = _levels(layout.entries(rows), layout.arity)
    subroots = (
        level.filter("is_root").selectExpr(
            "'' AS tree", "tree AS key", "digest", f"{height} AS height"
        )
        for height, level in enumerate(group_levels)
    )
    top_levels = _levels(reduce(DataFrame.union, subroots), layout.arity)
    root_row = top_levels[-1].first()
    return Manifest(
        layout,
        (root_row.digest if root_row else hashlib.sha256().digest()).hex(),
        group_levels,
        top_levels,
    )


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read a manifest written by :meth:`Manifest.write`."""
    metadata = json.loads(HadoopFolder(spark, folder).read_text(_MANIFEST_FILE))
    group_levels, top_levels = (
        [
            spark.read.parquet(f"{folder}/{tier}/{height}")
            for height in range(metadata["heights"][tier])
        ]
        for tier in ("groups", "top")
    )
    return Manifest(
        MerkleLayout(**metadata["layout"]), metadata["root"], group_levels, top_levels
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the hex root digest from a leaf's hex digest and its proof. No manifest is required."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(
            F.concat(_to_hex(step.before), acc, _to_hex(step.after)), 256
        ),
    )


def proof_to_hex(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into a hex string, level by level and from left to right."""
    return F.lower(
        F.array_join(
            F.transform(proof, lambda step: F.hex(F.concat(step.before, step.after))),
            "",
        )
    )


def _levels(entries: DataFrame, arity: int) -> list[DataFrame]:
    """Build levels bottom-up from the entries (``tree, key, digest``) until every tree is reduced to its root."""
    entries, n_entries = materialize_and_count(
        entries.withColumn("row", F.monotonically_increasing_id())
    )
    sort_cols = ["key", "digest", "row"]
    partitioned = entries.repartitionByRange(
        compute_task_count(entries.sparkSession, n_entries, _BLOCK_ROWS),
        "tree",
        *sort_cols,
    )
    partitioned = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    release(entries)
    nodes = with_running_totals(
        partitioned, {"position": "1L"}, "block", sort_cols, within=["tree"]
    )
    nodes = nodes.withColumn("index", F.col("position") - 1).drop(
        "position", "block", "row"
    )
    levels = []
    while True:
        level, n_non_root = materialize_and_count(
            _with_siblings(nodes, arity), where="NOT is_root"
        )
        release(partitioned)
        levels.append(level)
        if not n_non_root:
            return levels
        nodes = level.filter(f"index % {arity} = 0 AND NOT is_root").select(
            "tree",
            F.col("parent").alias("index"),
            _sha256(_to_hex(F.concat("digest", "after"))).alias("digest"),
        )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's sibling digests (``before`` and ``after``), ``parent`` index and ``is_root`` flag."""
    child_index = f"index % {arity}"
    offsets = range(1, arity)
    joined = nodes
    for offset in offsets:
        # Join each node's digest to the sibling ``offset`` positions before it, wrapping around within the parent.
        target_index = (
            "index ^ 1"
            if arity == 2
            else f"index - {child_index} + pmod(index - {offset}, {arity})"
        )
        joined = joined.join(
            nodes.selectExpr(
                "tree", f"{target_index} AS index", f"digest AS next_{offset}"
            ),
            _NODE_KEY,
            "left",
        )

    def concat_siblings(comparison_op: str) -> Column:
        parts = (
            f"coalesce(IF({child_index} + {offset} {comparison_op} {arity}, next_{offset}, NULL), X'')"
            for offset in offsets
        )
        return F.expr(f"concat({', '.join(parts)})")

    new_cols = {
        "before": concat_siblings(">="),
        "after": concat_siblings("<"),
        "parent": F.expr(f"index div {arity}"),
        "is_root": F.expr("index = 0 AND next_1 IS NULL"),
    }
    return joined.withColumns(new_cols).drop(*(f"next_{offset}" for offset in offsets))


def _join(left: DataFrame, right: DataFrame, key: list[str], how: str) -> DataFrame:
    return left.join(right, key, how)


def _propagate_proofs(
    parents: DataFrame, nodes: DataFrame, join_fn: Callable[..., DataFrame] = _join
) -> DataFrame:
    """Add the parent's ``subroot`` and ``proof`` to each node, prepending the node's step. A root is its own parent."""
    parent_proofs = parents.selectExpr("tree", "index AS parent", "subroot", "proof")
    proof_expr = "IF(is_root, proof, array_prepend(proof, struct(before, after)))"
    return join_fn(nodes, parent_proofs, ["tree", "parent"], how="left").withColumn(
        "proof", F.expr(proof_expr)
    )


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))
