"""Test URL verdicts against hand-written cases and brute-force matching. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokewise.llm.queries import url_verdicts
from spokewise.llm.urls import create_rule_table, with_verdicts
from tests.compare import assert_same_rows, get_executed_plan, values
from tests.llm.corpus import run_reference_sql_on_table

LONG_HOST = "a." * 9_000 + "net"
LONG_PATH = "/b" * 9_000
URL_CASES = [
    (
        "https://WWW.Example.NET/en/1?x=/",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "http://É.example.com/de/\n#a",
        "É.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    ("http://a.org?to=http://b.net/", "a.org", "", None, "allow"),
    ("://org/fr/", "org", "/fr/", "org/fr/", "allow"),
    ("file:///net/", "", "/net/", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
]


def test_verdicts_match_hand_written_cases(spark, tmp_path):
    pages = pa.table(
        {"page_id": range(len(URL_CASES)), "url": [case[0] for case in URL_CASES]}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    result = url_verdicts(spark, str(tmp_path))
    assert [row[1:] for row in values(result, *result.columns)] == URL_CASES
    assert_same_rows(
        result, run_reference_sql_on_table("url_verdicts", str(tmp_path), "pages")
    )


def test_sample_matches_reference_sql_and_uses_broadcast_join_on_hash_prefix(
    spark, sample_dir
):
    result = url_verdicts(spark, sample_dir)
    assert re.search(r"BroadcastHashJoin \[prefix#\d+L\]", get_executed_plan(result))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|html", get_executed_plan(result)
    )
    assert_same_rows(
        result, run_reference_sql_on_table("url_verdicts", sample_dir, "pages")
    )


@pytest.mark.parametrize("options", [{"prefix_bytes": 1}, {"broadcast_bytes": 0}])
def test_verdicts_match_brute_force_with_prefix_collisions_or_salted_join(
    spark, options
):
    rng = random.Random(3)

    def generate_location() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("ab/", k=5)))[: rng.randrange(7)]

    rules = {generate_location(): rng.choice(["allow", "block"]) for _ in range(400)}
    locations = [generate_location() for _ in range(1_000)] + [
        next(iter(rules))
    ] * 1_500
    expected = []
    for page_id, (host, path) in enumerate(locations):
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for (suffix, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(0, "block", None))[1:]))

    urls = ["http://" + "".join(location) for location in locations]
    pages_df = spark.createDataFrame(
        pa.table({"page_id": range(len(urls)), "url": urls})
    )
    rules_df = create_rule_table(
        spark, {host.upper() + path: v for (host, path), v in rules.items()}
    )
    verdicts_df = with_verdicts(pages_df, rules_df, default="block", **options)
    assert ("_salt" in get_executed_plan(verdicts_df)) == ("broadcast_bytes" in options)
    assert values(verdicts_df, "page_id", "verdict", "rule") == expected


def test_handles_empty_invalid_and_conflicting_rules(spark):
    pages_df = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")

    def apply_rules(*rules: tuple) -> list:
        rules_df = spark.createDataFrame(list(rules), "rule string, verdict string")
        return values(with_verdicts(pages_df, rules_df), "rule", "verdict")

    assert (
        apply_rules()
        == apply_rules((None, "block"), ("/c", "block"))
        == [(None, "allow")]
    )
    assert apply_rules(("b/", "allow"), ("b/", "block"), ("b/", "block")) == [
        ("b/", "block")
    ]
    with pytest.raises(ValueError, match="verdict"):
        apply_rules(("b/", None))
