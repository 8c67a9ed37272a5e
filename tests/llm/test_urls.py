import random
import re

import pytest

from tests.llm.support import (
    ASCII_LOWER,
    row_multiset,
    get_physical_plan,
    read_parquet_rows,
    table,
    uses_python_udf,
)
from wickwatch.llm import jobs
from wickwatch.llm.urls import filter_urls, build_rule_table

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def reference_url_decision(url, rules, default="allow"):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(suffix + prefix),
            len(suffix),
            verdict == "block",
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if (host == suffix or host.endswith(f".{suffix}")) and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, default))


def test_url_verdicts_match_reference(spark, sample_dir):
    result = jobs.url_verdicts(spark, sample_dir)
    pages = read_parquet_rows(sample_dir, "pages", "page_id", "url")
    assert row_multiset(result.collect()) == row_multiset(
        (page_id, *reference_url_decision(url, jobs.URL_RULES))
        for page_id, url in pages
    )
    assert not uses_python_udf(result) and "html" not in get_physical_plan(result)


def test_edge_case_urls(spark):
    # These URLs are synthetic.
    expected = {
        "HTTP://WWW.Example.ORG/en/123?x=/es/#top": (
            "www.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.example.com/de/": ("É.example.com", "/de/", "com/de/", "block"),
        "a://com/de/b://example.org/": (
            "com",
            "/de/b://example.org/",
            "com/de/",
            "block",
        ),
        "http://"
        + "a." * 50_000
        + "com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in expected for page_id in (1, 1, None)]
    result = filter_urls(
        table(spark, PAGES, pages, clashing=True),
        build_rule_table(spark, jobs.URL_RULES),
    )
    assert row_multiset(result.collect()) == row_multiset(
        (page_id, url, *expected[url]) for page_id, url in pages
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 24])
def test_overlapping_prefixes_and_ties_in_large_rule_set(spark, broadcast_limit):
    rng = random.Random(1)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    pages = [
        (page_id, "http://" + "".join(generate_host_and_path()))
        for page_id in range(500)
    ]
    result = filter_urls(
        table(spark, PAGES, pages),
        table(spark, RULES, rules),
        "block",
        1,
        broadcast_limit,
    )
    assert row_multiset(result.collect()) == row_multiset(
        (*page, *reference_url_decision(page[1], rules, "block")) for page in pages
    )


def test_empty_tables_and_rules_with_nulls(spark):
    pages = table(spark, PAGES, [(1, "http://a.test")])
    rules = table(
        spark,
        RULES,
        [("block", "TEST", None), (None, "a.test", ""), ("allow", None, "")],
    )
    assert filter_urls(pages, rules).first()[-2:] == ("test", "block")
    assert filter_urls(pages, rules.limit(0)).first()[-2:] == (None, "allow")
    assert filter_urls(pages.limit(0), rules).count() == 0
