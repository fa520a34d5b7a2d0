import random

import pytest

from millrace.llm import jobs, jobs_sql
from millrace.llm.url_rules import apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, create_df

RULES_SCHEMA = "host string, path string, verdict string"


def judged(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string", urls)
    )
    return apply_url_rules(pages_df, create_df(spark, RULES_SCHEMA, rules), **options)


def find_longest_matching_rule(host, path, rules):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (best_match[0] + best_match[1], best_match[2])
        if best_match
        else (None, "allow")
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), sample_dir, jobs_sql.URL_VERDICTS
    )


@pytest.mark.parametrize("rows_per_range", [100, 100_000])
def test_nested_rules_match_brute_force(spark, rows_per_range):
    rng = random.Random(1)

    def generate_host_path(max_labels):
        host = ".".join(
            rng.choices(
                ["a", "b", "a-b", "ab", "é", "a!"], k=rng.randint(1, max_labels)
            )
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (*generate_host_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_paths = [generate_host_path(4) for _ in range(1000)] + [("b.a", "/x")] * 500
    urls = [
        (page_id, f"http://{host}{path}?q")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    result_df = judged(spark, urls, rules, rows_per_range=rows_per_range).select(
        "page_id", "rule", "verdict"
    )
    assert_rows_equal(
        result_df,
        [
            (page_id, *find_longest_matching_rule(*host_path, rules))
            for page_id, host_path in enumerate(host_paths)
        ],
    )


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("ORG", "/", "block"),
        ("net", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
    ]
    cases = {
        None: ("", "", None),
        "example.org/a": ("", "", None),
        "://": ("", "", None),
        "HTTP://É.Example.ORG/A://b#c": ("É.example.org", "/A://b", "org/"),
        "http://example.org?x=/": ("example.org", "", None),
        "http://example.net#/": ("example.net", "", "net"),
        "http://examplenet/": ("examplenet", "/", None),
        "http://example.com/" + "a" * 50_000: ("example.com", "/" + "a" * 50_000, None),
    }
    result_df = judged(spark, [(None, url) for url in cases] * 2, rules).select(
        "url", "host", "path", "rule", "key"
    )
    assert_rows_equal(
        result_df, [(url, *parts, "extra") for url, parts in cases.items()] * 2
    )


def test_empty_tables(spark):
    assert judged(spark, [], [("org", "/", "block")]).isEmpty()
    assert (
        judged(spark, [(1, "http://example.org/")], [], default="block").first().verdict
        == "block"
    )
