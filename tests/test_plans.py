"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from feedtide.plans.polling.queries import poll_error_rates
from feedtide.plans.topic.queries import decode_posts
from feedtide.plans.windows.queries import (
    all_window_metrics,
    window_content_shares,
    window_value_counts,
)
from feedtide.plans.words.queries import daily_top_words, distinctive_community_words


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Provide a function that executes a query and returns its final physical plan."""

    def run_and_explain(query):
        result_df = query(spark, sample_dir)
        result_df.toArrow()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize("query", [decode_posts, poll_error_rates])
def test_response_json_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1


def test_metric_prunes_columns_and_partially_aggregates_before_each_shuffle(plan_of):
    plan = plan_of(window_content_shares)
    assert "title" not in plan and "url" not in plan
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*Aggregate.*partial_", plan))
        == 2
    )


@pytest.mark.parametrize(
    "query", [all_window_metrics, window_value_counts, distinctive_community_words]
)
def test_input_is_scanned_and_tokenized_once_across_branches(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("regexp_extract_all")) == (1, 1)


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(daily_top_words)
    )
