"""Test PII bootstrapping against a reference implementation. All addresses and account names are synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import findings, table
from wayweave.llm.personal_data import BootstrapConfig, mark_personal_data
from wayweave.session import get_shared_folder, run_concurrently
from wayweave.sources.filesystem import HadoopFolder

BOOTSTRAP_CONFIGS = (
    BootstrapConfig(),
    BootstrapConfig(rounds=1),
    BootstrapConfig(min_support=12, min_confidence=0.65),
)
EMAIL_ADDRESSES = [f"user{i}@example.com" for i in range(600)]
ACCOUNTS = [f"acct_{i}x" for i in range(120)]
DATES = [f"19{i // 9 + 10}-01-0{i % 9 + 1}" for i in range(400)]


def generate_corpus():
    """Generate lines of two context words, an entity and a final word, weighting emails, accounts and dates by context."""
    weights_by_context = {
        "reach me": (80, 20, 0),
        "write to": (75, 25, 0),
        "my login": (70, 29, 1),
        "signed by": (15, 85, 0),
        "printed on": (3, 1, 96),
        "valid until": (0, 1, 99),
    }
    rng = random.Random(0)
    return [
        f"{context} {rng.choice(entities)} {rng.choice(['now', 'today', 'please'])}"
        for context, weights in weights_by_context.items()
        for entities in rng.choices([EMAIL_ADDRESSES, ACCOUNTS, DATES], weights, k=200)
    ]


LINES = generate_corpus()


def reference_bootstrap(settings):
    entities_by_pattern = defaultdict(set)
    for first, second, candidate, next_word in map(str.split, LINES):
        for pattern in (second,), (first, second), (second, None, next_word):
            entities_by_pattern[pattern].add(candidate)
    entity_scores = seeds = dict.fromkeys(
        set(EMAIL_ADDRESSES) & set().union(*entities_by_pattern.values()), 1.0
    )
    for _ in range(settings.rounds):
        previous_scores, entity_scores = entity_scores, dict(seeds)
        for entities in entities_by_pattern.values():
            scores = [
                previous_scores[entity]
                for entity in entities
                if entity in previous_scores
            ]
            confidence = sum(scores) / (len(entities) + 1)
            if (
                len(scores) >= settings.min_support
                and confidence >= settings.min_confidence
            ):
                entity_scores.update(
                    {
                        entity: max(entity_scores.get(entity, 0), confidence)
                        for entity in entities
                    }
                )
        if len(entity_scores) == len(previous_scores):
            break
    return entity_scores.keys() - seeds.keys()


@pytest.fixture(scope="module")
def discovered(cluster):
    def find_identifiers(settings):
        rows = findings(
            mark_personal_data(table(cluster(), [*enumerate(LINES)]), settings), "spans"
        )
        return {
            text[s["start"] : s["end"]]
            for _, text, spans in rows
            for s in spans
            if s["kind"] == "identifier"
        }

    return dict(
        zip(
            BOOTSTRAP_CONFIGS,
            run_concurrently(
                cluster(),
                *(
                    lambda config=config: find_identifiers(config)
                    for config in BOOTSTRAP_CONFIGS
                ),
            ),
        )
    )


@pytest.mark.parametrize("settings", BOOTSTRAP_CONFIGS)
def test_discovered_identifiers_match_reference(discovered, settings):
    assert discovered[settings] == reference_bootstrap(settings) != set()


def test_detects_injected_accounts_and_ignores_dates(discovered):
    injected = set(ACCOUNTS) & {line.split()[2] for line in LINES}
    detected = discovered[BootstrapConfig()]
    assert len(detected & injected) >= 0.9 * max(len(injected), len(detected))
    assert discovered[BootstrapConfig(rounds=1)] < detected


def test_shared_folder_never_contains_pii_and_retains_only_spans(cluster, monkeypatch):
    def list_parquet_files(folder):
        return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))

    def capture_and_remove(folder):
        written.update(
            {
                file: str(pq.read_table(file).to_pylist())
                for file in list_parquet_files(shared_folder)
                - existing_files
                - set(written)
            }
        )
        original_remove(folder)

    spark = cluster()
    written = {}
    original_remove = HadoopFolder.remove
    shared_folder = get_shared_folder(spark)
    existing_files = list_parquet_files(shared_folder)
    monkeypatch.setattr(HadoopFolder, "remove", capture_and_remove)
    mark_personal_data(table(spark, [*enumerate(LINES)]), BootstrapConfig(rounds=1))
    assert any("reach me _" in rows for rows in written.values())
    assert not any(
        "@example.com" in rows or "acct_" in rows for rows in written.values()
    )
    assert {
        tuple(pq.read_schema(file).names)
        for file in list_parquet_files(shared_folder) - existing_files
    } == {("doc", "spans")}
