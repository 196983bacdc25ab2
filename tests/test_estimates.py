"""Tests comparing approximate and predictive jobs with exact results and held-out outcomes."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.comparison import connect
from tests.shops import order, values
from tests.unruly_shop import write_edge_case_shop
from tillwork import Tables
from tillwork.plans.expected_sql import build_expected_sql
from tillwork.reports.finance.slip_risk import score_slip_orders, slip_payment_risk
from tillwork.reports.fulfilment.warehouse import approx_fulfilment_lead_times
from tillwork.reports.marketing.customers import approx_distinct_buyers

EXACT_BUYERS = build_expected_sql(approx_distinct_buyers, "exact_distinct_buyers")
ALL_LEAD_TIMES = build_expected_sql(approx_fulfilment_lead_times, "all_lead_times")
SLIP_OUTCOMES = build_expected_sql(slip_payment_risk, "slip_outcomes")


@pytest.fixture(scope="module", params=["sample", "unruly"])
def source(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_edge_case_shop(tmp_path_factory.mktemp("unruly"), seed=5)


def run_reference_query(source: str, query: str) -> list[tuple]:
    return connect(source).sql(query).fetchall()


def test_approx_distinct_buyers_is_within_five_percent(spark, source):
    exact = {
        (brand, month): counts
        for brand, month, *counts in run_reference_query(source, EXACT_BUYERS)
    }
    estimates = approx_distinct_buyers(spark, source).collect()
    assert len(estimates) == len(exact) > 0
    for row in estimates:
        line_count, buyers = exact[row.brand, row.month]
        assert row.line_count == line_count
        assert abs(row.buyers - buyers) <= max(2, 0.05 * buyers)


def test_lead_time_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    exact = {
        (month, stage): lead_times
        for month, stage, lead_times in run_reference_query(source, ALL_LEAD_TIMES)
    }
    estimates = approx_fulfilment_lead_times(spark, source).collect()
    assert len(estimates) == len(exact) > 0
    for row in estimates:
        lead_times = exact[row.month, row.stage]
        assert row.orders == len(lead_times)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(lead_times, estimate) + 1,
                bisect_right(lead_times, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.orders) <= 1 + row.orders / 100
                for rank in ranks
            )


def test_every_held_out_slip_order_is_scored(spark, source):
    scores = values(slip_payment_risk(spark, source))
    assert [score[:2] for score in scores] == [
        (doc_id, paid)
        for doc_id, paid, is_held_out in run_reference_query(source, SLIP_OUTCOMES)
        if is_held_out
    ]
    assert all(0 < probability < 1 for _, _, probability in scores)


def test_slip_model_beats_base_rate_on_held_out_orders(spark, data_root):
    source = str(data_root / "sf0.1")
    training_labels = [
        paid
        for _, paid, is_held_out in run_reference_query(source, SLIP_OUTCOMES)
        if not is_held_out
    ]
    base_rate = sum(training_labels) / len(training_labels)
    scores = slip_payment_risk(spark, source).collect()

    def log_loss(probabilities) -> float:
        return -sum(
            math.log(p if row.paid else 1 - p) for row, p in zip(scores, probabilities)
        ) / len(scores)

    assert log_loss(row.probability for row in scores) < 0.95 * log_loss(
        [base_rate] * len(scores)
    )


def test_scores_have_no_label_leakage_and_saved_model_reproduces_them(
    spark, sample, out
):
    scores = dict(
        values(slip_payment_risk(spark, sample, out_dir=out), "doc_id", "probability")
    )
    tables = Tables(spark, sample)
    is_held_out = F.col("doc_date") >= "2017-09-01"
    masked_headers = tables["doc_headers"].withColumn(
        "payment_status", F.when(~is_held_out, F.col("payment_status"))
    )

    retrained = slip_payment_risk(
        spark, {"doc_headers": masked_headers, "partners": tables["partners"]}
    )
    rescored = score_slip_orders(
        spark,
        {
            "doc_headers": masked_headers.filter(is_held_out),
            "partners": tables["partners"],
        },
        out,
    )
    assert dict(values(retrained, "doc_id", "probability")) == pytest.approx(scores)
    assert dict(values(rescored, "doc_id", "probability")) == scores


@pytest.mark.parametrize("earlier_orders", [0, 3])
def test_probability_is_half_when_training_data_lacks_a_class(
    spark, shop, earlier_orders
):
    headers = [order(n, terms=4, total=n) for n in range(earlier_orders)] + [
        order(9, terms=4, doc_date="2017-09-01")
    ]
    assert values(slip_payment_risk(spark, shop(doc_headers=headers))) == [
        (9, True, 0.5)
    ]
