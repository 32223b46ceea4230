"""Validate reports on the sample corpus against DuckDB reference queries and corpus labels."""

import html
import re

import pytest
from pyspark.sql import functions as F

from civicroster.expected import expected_sql
from civicroster.llm import queries
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.session import get_physical_plan, get_sample_feeds_dir, settings


@pytest.mark.parametrize(
    ("report", "statement", "unstated"),
    [
        (queries.quality_verdicts, "basic_quality_counts", ["kept", "probability"]),
        (queries.language_model_scores, "word_model_scores", ["score"]),
        (queries.repeated_passage_digests, "repeated_passage_digests", []),
        (queries.near_duplicate_groups, "near_duplicate_groups", []),
    ],
)
@pytest.mark.parametrize(
    "scale", ["sf0.001", pytest.param("sf0.01", marks=pytest.mark.exhaustive)]
)
def test_report_matches_reference_sql(spark, scale, report, statement, unstated):
    data_dir = get_sample_feeds_dir(scale)
    result_df = report(spark, data_dir).drop(*unstated)
    assert assert_matches_sql(result_df, data_dir, expected_sql(statement)) > 0


def test_quality_verdicts_match_held_out_labels(spark):
    data_dir = get_sample_feeds_dir("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_rows = verdicts_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        is_correct = [
            row.kept == label for row in labelled_rows if row.quality == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_page_texts_match_article_content(spark):
    def extract_article_text(markup: str) -> str:
        inner_html = markup.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = get_sample_feeds_dir("sf0.01")
    pages = collect_sorted_rows(
        run_sql(data_dir, "SELECT page_id, url, html FROM pages")
    )
    expected = [
        (*page, extract_article_text(markup), len(extract_article_text(markup)))
        for *page, markup in pages
    ]
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, data_dir).drop("n_template_blocks")
        )
        == expected
    )


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for name, num_files in (("one", 1), ("many", parallelism)):
        spark.range(0, 20_000, 1, num_files).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rebalanced_df = queries.read_and_rebalance(spark, str(tmp_path), "one")
        assert (
            rebalanced_df.select(F.spark_partition_id()).distinct().count()
            == parallelism
        )
    assert "Exchange" not in get_physical_plan(
        queries.read_and_rebalance(spark, str(tmp_path), "many")
    )
