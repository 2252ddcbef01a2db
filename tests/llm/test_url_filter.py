"""Test URL filtering against a brute-force evaluation of every rule. All URLs are synthetic."""

import random
import re

from tarnhouse.llm.url_filter import (
    RULE_SCHEMA,
    SITE_RULES,
    URL_VERDICTS_SQL,
    apply_url_rules,
    query_url_verdicts,
)
from tarnhouse.session import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    to_multiset,
    get_data_folder,
    get_physical_plan,
    run_sql,
)

PAGES_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://",
        "http:///en/",
        "http://net",
        "http://net/",
        "http://.net/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/a?b#c",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://example.net?/en/",
    ),
    *(
        "http://notexample.net/en/",
        "http://example.net.org/fr/",
        "http://example.net:80/en/",
        "http://example.net./",
    ),
    *(
        "http://É.example.com/de/é",
        "http://example-a.com/de/",
        "a://b.org/fr/c://d.net/",
        "http://internet/",
    ),
    *(
        "http://a.org/fr/\U0010ffff",
        "http://a\n.org/fr/\n",
        "http://example.com/de/" + "x" * 200_000,
    ),
]


def compute_expected_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(site + prefix), len(site), verdict, site + prefix)
        for site, prefix, verdict in rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def assert_url_verdicts(spark, urls, rules):
    rows = [(index % 7, url) for index, url in enumerate(urls)]
    result = apply_url_rules(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
    )
    assert to_multiset(result) == to_multiset(
        (*row, *compute_expected_verdict(row[1], rules)) for row in rows
    )


def test_handles_edge_case_and_duplicate_urls(spark):
    assert_url_verdicts(spark, EDGE_CASE_URLS * 7, SITE_RULES)


def test_resolves_nested_tied_and_conflicting_rules_with_skewed_urls(uncoalesced):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def generate_path():
        return "/"[: rng.randint(0, 9)] and "/" + "".join(
            rng.choices("xy/.", k=rng.randint(0, 4))
        )

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    assert_url_verdicts(
        uncoalesced,
        [f"http://{generate_host()}{generate_path()}" for _ in range(2000)]
        + ["http://a.b/x"] * 1000,
        rules,
    )


def test_ignores_invalid_rules_and_preserves_extra_columns(spark):
    rules = [
        (None, "/", "allow"),
        ("a.org", "/", None),
        ("a.org", "/", "maybe"),
        ("B.ORG", None, "allow"),
    ]
    pages = make_documents_df(
        spark,
        [(1, "http://a.org/", "old"), (2, "http://b.org", "old")],
        f"{PAGES_SCHEMA}, host string",
    )
    result = apply_url_rules(
        with_conflicting_columns(pages),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
        default="block",
    )
    assert_conflicting_columns_preserved(result)
    assert to_multiset(result.select("host", "rule", "verdict")) == to_multiset(
        [("a.org", None, "block"), ("b.org", "b.org", "allow")]
    )


def test_handles_empty_pages_or_rules(spark):
    assert_url_verdicts(spark, [], SITE_RULES)
    assert_url_verdicts(spark, ["http://a.net/"], [])


def test_query_avoids_python_udfs_and_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    result = query_url_verdicts(spark, folder)
    assert "Python" not in get_physical_plan(result)
    assert_same_table(result.toArrow(), run_sql(folder, URL_VERDICTS_SQL))
