import re

from pyspark.sql import functions as F

from civicroster.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    HostRule,
    with_url_verdict,
)
from civicroster.operators.frames import create_report_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.session import LARGE_DATA_CONF, get_physical_plan, settings

RULES = [
    HostRule(BLOCK, "test"),
    HostRule(ALLOW, "good.test", "/en/"),
    HostRule(ALLOW, "test"),
]


def make_url_df(spark, urls):
    return with_conflicting_columns(create_report_df(spark, zip(urls), "url string"))


def make_numbered_url_df(spark, start, stop, column_name="url"):
    return spark.range(start, stop).select(
        "id", F.concat(F.lit("http://h.example/"), "id").alias(column_name)
    )


def test_rules_take_precedence_and_blocklist_matches_normalized_urls(spark):
    long_path = "/" + "p" * 100_000
    expected = [
        (
            "http://A.Good.TEST/en/x?q#f",
            "a.good.test",
            "/en/x",
            "good.test/en/",
            ALLOW,
            False,
        ),
        (
            "http://good.test/en/listed",
            "good.test",
            "/en/listed",
            "good.test/en/",
            ALLOW,
            True,
        ),
        ("http://notgood.test/en/", "notgood.test", "/en/", "test/", BLOCK, False),
        ("http://good.test/EN/", "good.test", "/EN/", "test/", BLOCK, False),
        ("http://good.test?/en/", "good.test", "", None, ALLOW, False),
        ("x://É.example/a://b\n", "É.example", "/a://b\n", None, ALLOW, False),
        (
            "https://WWW.bad.example:443/p/?b=2&utm_x=1&a=1#t",
            "www.bad.example:443",
            "/p/",
            None,
            BLOCK,
            True,
        ),
        ("http://bad.example/p?a=1", "bad.example", "/p", None, ALLOW, False),
        (
            f"http://bad.example{long_path}",
            "bad.example",
            long_path,
            None,
            ALLOW,
            False,
        ),
        *[
            (url, "", "", None, ALLOW, False)
            for url in (None, None, "", "bad.example/p")
        ],
    ]
    blocklist = [
        *["http://bad.example/p?a=1&b=2"] * 2,
        "ftp://good.test/en/listed/",
        None,
        "",
    ]
    verdicts_df = with_url_verdict(
        make_url_df(spark, [row[0] for row in expected]),
        make_url_df(spark, blocklist),
        RULES,
    )
    assert collect_sorted_rows(verdicts_df.select("url", "url_verdict.*")) == sort_rows(
        expected
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    with settings(spark, LARGE_DATA_CONF):
        verdicts_df = with_url_verdict(
            make_numbered_url_df(spark, 0, 3000),
            make_numbered_url_df(spark, 0, 1000),
            bits_per_url=1,
        )
        blocked_df = verdicts_df.filter("url_verdict.verdict = 'block'").select("id")
        assert collect_sorted_rows(blocked_df) == [(i,) for i in range(1000)]
        assert "ShuffledHashJoin" in get_physical_plan(verdicts_df) and not re.search(
            "Python", get_physical_plan(verdicts_df)
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BlockedBloomFilter(make_numbered_url_df(spark, 0, 5000, "key")).probe(
        make_numbered_url_df(spark, 0, 55_000, "key")
    )
    hits_by_membership = dict(
        probed_df.filter("possible").groupBy(F.col("id") < 5000).count().collect()
    )
    assert (
        hits_by_membership[True] == 5000
        and hits_by_membership.get(False, 0) < 0.003 * 50_000
    )


def test_handles_empty_input_or_blocklist(spark):
    urls_df = make_url_df(spark, ["http://h.example/"])
    empty_df = make_url_df(spark, [])
    assert with_url_verdict(urls_df, empty_df).first().url_verdict.verdict == ALLOW
    assert with_url_verdict(empty_df, urls_df).isEmpty()
