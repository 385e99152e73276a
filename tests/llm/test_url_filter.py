from itertools import product

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import findings, table
from wayweave.llm.url_filter import BROADCAST_RULE_BYTES, apply_url_rules
from wayweave.session import HOT_KEY_ROWS

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
SAMPLE_RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.net", "/en/", "allow"),
    ("b.org", "/", "allow"),
    ("org", "/ab", "block"),
    ("tie.org", None, "allow"),
    ("tie.org", "", "block"),
    (None, "/", "block"),
]
CASES = [
    (
        "https://WWW.Example.net/en/A?x#y",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en?/", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("x?y://É..net/\n://b", "É..net", "/\n://b", "net/", "block"),
    ("http://b.org/abc", "b.org", "/abc", "b.org/", "allow"),
    ("http://c.org/abc", "c.org", "/abc", "org/ab", "block"),
    ("http://tie.org#/", "tie.org", "", "tie.org", "block"),
    (
        "://" + "a." * 20_000 + "net" + "/a" * 20_000,
        "a." * 20_000 + "net",
        "/a" * 20_000,
        "net/",
        "block",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def get_url_verdicts(spark, pages, rules, **options):
    result = apply_url_rules(
        table(spark, pages, PAGES), spark.createDataFrame(rules, RULES), **options
    )
    return findings(result, "host", "path", "rule", "verdict", keys=("page_id", "url"))


def test_known_cases_with_duplicate_rows_and_null_ids(spark):
    expected = [(page_id, *case) for page_id in (None, 1, 1) for case in CASES]
    assert_rows_equal(
        get_url_verdicts(spark, [row[:2] for row in expected], SAMPLE_RULES), expected
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_RULE_BYTES: 1, HOT_KEY_ROWS: 20}],
    ids=["broadcast", "salted"],
)
def test_hash_prefix_collisions_are_resolved_by_digest(cluster, settings):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    url_parts = [
        *product(
            hosts,
            [
                "",
                *(
                    "/" + "".join(chars)
                    for n in range(4)
                    for chars in product("x/", repeat=n)
                ),
            ],
        )
    ]
    rules = [
        (*parts, ["allow", "block"][i % 2]) for i, parts in enumerate(url_parts[3::7])
    ]

    def brute_force_match(host, path):
        matches = [
            (h, p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(
            ((len(h + p), len(h), h + p, verdict) for h, p, verdict in matches),
            default=(None, "block"),
        )[-2:]

    expected = [
        (i, f"https://{''.join(parts)}", *parts, *brute_force_match(*parts))
        for i, parts in enumerate(url_parts)
    ]
    pages = [row[:2] for row in expected]
    assert_rows_equal(
        get_url_verdicts(
            cluster(settings), pages, rules, default="block", prefix_bytes=1
        ),
        expected,
    )


def test_empty_tables(spark):
    assert get_url_verdicts(spark, [], SAMPLE_RULES) == []
    assert get_url_verdicts(spark, [(1, "a://b/c")], []) == [
        (1, "a://b/c", "b", "/c", None, "allow")
    ]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        get_url_verdicts(spark, [], [("net", "/", "Block")])


def test_query_plan_has_no_python_udfs_or_nested_loop_joins(spark, capsys):
    apply_url_rules(
        table(spark, [(1, "a://b/c")], PAGES),
        spark.createDataFrame(SAMPLE_RULES, RULES),
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "NestedLoop")
    )
