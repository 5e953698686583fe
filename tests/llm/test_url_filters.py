"""Tests for URL filtering against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import count, product

import pytest

from tests.llm.samples import documents, lower_ascii
from tests.support import assert_same_rows, final_plan
from tracekiln.llm import url_filters
from tracekiln.llm.queries import URL_RULES
from tracekiln.llm.url_filters import ALLOW, BLOCK, evaluate_url_rules

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def apply_url_rules(spark, urls, rules=URL_RULES, **options):
    pages_df = documents(spark, urls, PAGES)
    return evaluate_url_rules(
        pages_df, spark.createDataFrame(list(rules), RULES), **options
    )


def longest_matching_rule(url: str | None, rules) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict == BLOCK, suffix + prefix, verdict)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, None))[-2:]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filters, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rules = [
        *URL_RULES,
        ("a.com", "/d", ALLOW),
        ("net", "", BLOCK),
        ("net", "", ALLOW),
    ] * 2
    hosts = [
        "org",
        "EXAMPLE.org",
        "a.b.example.org",
        "badexample.org",
        "a.com",
        "É.net",
        "",
        ".",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/x",
        "/en/1",
        "/en/19?a=/es/",
        "/de/é#/fr/",
        "?x=http://y",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "http://" + "a." * 5000 + "org/" + "b/" * 5000,
    ]
    rows = [
        *enumerate(urls),
        (1, urls[1]),
        (1, urls[12]),
        (None, urls[12]),
        (None, None),
    ]
    actual = apply_url_rules(spark, rows, rules).collect()
    assert_same_rows(
        [
            (r.page_id, r.url, r.host, r.path, r.rule, r.rule and r.verdict)
            for r in actual
        ],
        [(page_id, url, *longest_matching_rule(url, rules)) for page_id, url in rows],
    )


def test_blocks_non_canonical_forms_of_blocked_urls(spark):
    verdicts = {
        "http://example.org:8080/es/a": BLOCK,
        "http://me@example.org./es/a": BLOCK,
        "http://a.com//de/": BLOCK,
        "http://a.com/x/../%64e/./a": BLOCK,
        "http://a.com/de": ALLOW,
        "http://a.com/%zz/": ALLOW,
        "http://a.net/de/": ALLOW,
    }
    actual = apply_url_rules(spark, enumerate(verdicts)).collect()
    assert {row.url: row.verdict for row in actual} == verdicts
    assert {row.rule for row in actual} == {None}


def test_hash_prefix_collision_does_not_match(spark):
    hosts_by_hash = {}
    for index in count():
        host = f"h{index}.test"
        colliding_host = hosts_by_hash.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    actual_df = apply_url_rules(
        spark,
        [(1, f"http://{colliding_host}/"), (2, f"http://{host}/")],
        [(colliding_host, "/", BLOCK)],
    )
    assert_same_rows(actual_df.select("page_id", "verdict"), [(1, BLOCK), (2, ALLOW)])


def test_accepts_empty_inputs_and_rejects_malformed_rules(spark):
    assert (
        apply_url_rules(spark, [(1, "http://a.org/")], [], default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
    assert apply_url_rules(spark, []).isEmpty()
    for rule in [("a.org", "es", BLOCK), (None, "/", BLOCK), ("a.org", "/", None)]:
        with pytest.raises(ValueError, match="bad host, path or verdict"):
            apply_url_rules(spark, [], [rule])


def test_plan_scans_pages_once_prunes_html_and_avoids_python_udfs(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    plan = final_plan(
        evaluate_url_rules(pages_df, spark.createDataFrame(list(URL_RULES), RULES))
    )
    assert plan.count("struct<page_id:bigint,url:string>") == 1
    assert not re.search("html|Python|Arrow|Pandas|NestedLoop|Cartesian", plan)
