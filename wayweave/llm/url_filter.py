"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Matching rules directly would require a join on suffixes and prefixes, which Spark can only run as a
nested loop join. Instead, as in Safe Browsing, each URL is expanded into the few candidate *expressions*
(a host suffix plus a path prefix) that could equal a rule. Candidates are equi-joined to the rules on a
SHA-256 hash prefix, and each match is verified against the full digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wayweave.llm.documents import join_annotations
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize_and_aggregate
from wayweave.session import Setting

VERDICTS = ("allow", "block")
# Maximum size of the rules, in bytes, for a broadcast join.
BROADCAST_RULE_BYTES = Setting("spark.wayweave.broadcastRuleBytes", 32 << 20)

# Rule statistics: estimated size (allowing 128 bytes per rule for hashes), number of invalid verdicts,
# and the distinct host label counts and path lengths.
_RULE_SUMMARY_SQL = f"""struct(
    coalesce(sum(octet_length(precedence.rule) + 128), 0) AS n_bytes,
    count_if(coalesce(precedence.verdict, '') NOT IN {VERDICTS}) AS n_unreadable,
    collect_set(size(split(host, '[.]'))) AS label_counts,
    collect_set(length(path)) AS path_lengths)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with ``page_id`` and ``url``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule takes precedence, with ties going to the longer host and then to
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks
    ``://`` has an empty host and path. Rules without a host are ignored, and a null path is treated as empty.
    Rules are deduplicated; duplicate pages and pages with a null id are evaluated like any other.
    """
    rules, summary = materialize_and_aggregate(
        _add_hash_prefix(_normalize_rules(rules), prefix_bytes), _RULE_SUMMARY_SQL
    )
    if summary.n_unreadable or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    host, path = split_url(F.col("url"))
    page_key = F.struct("page_id", host.alias("host"), path.alias("path"))
    candidates = _add_hash_prefix(
        _expand_url_candidates(pages.select(page_key.alias("page")), summary),
        prefix_bytes,
    ).drop("host", "path")
    rules = rules.select("prefix", F.col("digest").alias("rule_digest"), "precedence")
    if summary.n_bytes <= BROADCAST_RULE_BYTES.read(pages.sparkSession):
        prefix_matches = candidates.join(F.broadcast(rules), "prefix")
    else:
        # Salt the join to handle skew: a top-level domain or large site puts many candidates under one hash prefix.
        prefix_matches = salted_join(candidates, rules, "prefix", "page")
    best_matches = (
        prefix_matches.filter("digest = rule_digest")
        .groupBy("page")
        .agg(F.max("precedence").alias("winner"))
    )
    annotated = join_annotations(
        pages, best_matches.select("page", "winner.rule", "winner.verdict"), page_key
    )
    return annotated.withColumns(
        {"host": host, "path": path, "verdict": F.coalesce("verdict", F.lit(default))}
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path without its query string or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _normalize_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    precedence = "struct(length(host || path) AS size, length(host) AS host_size, verdict, host || path AS rule)"
    return (
        rules.filter("host != ''")
        .selectExpr("host", "path", f"{precedence} AS precedence")
        .distinct()
    )


def _expand_url_candidates(pages: DataFrame, summary: Row) -> DataFrame:
    """Return ``page, host, path`` for each combination of host suffix and path prefix.

    Only host label counts and path lengths that occur in some rule are generated.
    """

    def explode_sizes_up_to(sizes: list[int], limit_expr: str) -> Column:
        return F.explode(
            F.filter(
                F.lit(sorted(sizes)).cast("array<int>"),
                lambda size: size <= F.expr(limit_expr),
            )
        )

    return (
        pages.select(
            "page",
            explode_sizes_up_to(
                summary.label_counts, "size(split(page.host, '[.]'))"
            ).alias("n_labels"),
        )
        .select(
            "page",
            "n_labels",
            explode_sizes_up_to(summary.path_lengths, "length(page.path)").alias(
                "n_chars"
            ),
        )
        .selectExpr(
            "page",
            "substring_index(page.host, '.', -n_labels) AS host",
            "left(page.path, n_chars) AS path",
        )
    )


def _add_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    # A URL's host and path never contain a question mark, so it is a safe delimiter.
    hashed = df.withColumn("digest", F.expr("unhex(sha2(host || '?' || path, 256))"))
    return hashed.withColumn("prefix", F.substring("digest", 1, prefix_bytes))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
