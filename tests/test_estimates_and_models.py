"""Tests that sketches stay within their error bounds and models beat simple baselines on held-out data."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stayline.models import queries as models
from stayline.rooms.queries import approx_lead_time_quantiles
from stayline.services.queries import (
    approx_active_members,
    approx_booking_value_quantiles,
)
from tests.support import (
    assert_rows,
    read_exports,
    collect_rows,
    run_duckdb_query,
    write_exports,
)

VISITS_SQL = """(
    SELECT *, (SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
               FROM service_items i WHERE i.booking_id = b.booking_id) AS total
    FROM service_bookings b SEMI JOIN service_members USING (member_id)
    WHERE status IN ('CONFIRMED', 'COMPLETED'))"""


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df))


def check_quantiles(estimates, exact, keys, quantiles, rank_error):
    values_by_key = {
        tuple(row[key] for key in keys): sorted(row["found"]) for row in exact
    }
    assert len(estimates) == len(values_by_key)
    for row in estimates:
        values = values_by_key[tuple(row[key] for key in keys)]
        assert row["num_bookings"] == len(values)
        for q in quantiles:
            low = math.floor((q - rank_error) * len(values))
            high = math.ceil((q + rank_error) * len(values)) + 1
            assert (
                values[max(low, 1) - 1] - 1e-6
                <= row[f"p{round(q * 100)}"]
                <= values[min(high, len(values)) - 1] + 1e-6
            )


def test_booking_value_quantiles(spark, folder):
    exact = run_duckdb_query(
        folder,
        f"SELECT strftime(start_time, '%Y-%m') AS month, list(total::DOUBLE) AS found FROM {VISITS_SQL} GROUP BY 1",
    )
    check_quantiles(
        collect_rows(approx_booking_value_quantiles(spark, folder)),
        exact,
        ["month"],
        (0.5, 0.9, 0.99),
        0.005,
    )


def test_lead_time_quantiles(spark, folder):
    exact = run_duckdb_query(
        folder,
        """SELECT room_type, strftime(start_date, '%Y-%m') AS month,
               list(date_diff('second', created_at, start_date) / 86400) AS found
           FROM room_bookings JOIN rooms USING (room_id) WHERE created_at IS NOT NULL GROUP BY ALL""",
    )
    check_quantiles(
        collect_rows(approx_lead_time_quantiles(spark, folder)),
        exact,
        ["room_type", "month"],
        (0.1, 0.5, 0.9),
        0.01,
    )


def test_active_members(spark, folder):
    exact = run_duckdb_query(
        folder,
        """WITH visits AS (
               SELECT start_time::DATE AS day, member_id
               FROM service_bookings WHERE status IN ('CONFIRMED', 'COMPLETED'))
           SELECT activity_date, count(*) AS num_bookings, count(DISTINCT member_id) AS members
           FROM (SELECT DISTINCT day AS activity_date FROM visits) JOIN visits ON activity_date - day BETWEEN 0 AND 29
           GROUP BY ALL""",
    )
    estimates = approx_active_members(spark, folder)
    assert_rows(estimates.drop("active_members"), exact)
    exact_counts = {row["activity_date"]: row["members"] for row in exact}
    for row in collect_rows(estimates):
        assert row["active_members"] == pytest.approx(
            exact_counts[row["activity_date"]], rel=0.05, abs=2
        )


def test_cancellation_risk_scores_every_booking_after_cutoff(spark, folder):
    risks = models.cancellation_risk(spark, folder)
    expected_sql = "SELECT booking_id, status = 'CANCELLED' AS cancelled FROM room_bookings WHERE start_date >= '2025-05-01'"
    assert_rows(
        risks.where("risk BETWEEN 0 AND 1").drop("risk"),
        run_duckdb_query(folder, expected_sql),
    )


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, sample_folder):
    past_bookings = run_duckdb_query(
        sample_folder,
        "SELECT booking_id FROM room_bookings WHERE start_date < '2025-09-10' AND status IS NOT NULL",
    )
    scored = to_pandas(models.cancellation_risk(spark, sample_folder)).merge(
        pd.DataFrame(past_bookings)
    )
    cancelled = scored.cancelled.astype(bool)
    area_under_curve = (
        scored.risk.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2
    ) / (~cancelled).sum()
    assert area_under_curve >= 0.65
    assert scored.risk.mean() == pytest.approx(cancelled.mean(), abs=0.06)


def get_daily_demand(folder):
    rows = run_duckdb_query(
        folder,
        """SELECT service_name, start_time::DATE AS day, count(DISTINCT booking_id) AS n
           FROM service_items JOIN service_bookings USING (booking_id)
           WHERE status IN ('CONFIRMED', 'COMPLETED') GROUP BY ALL""",
    )
    return defaultdict(
        int, {(row["service_name"], row["day"]): row["n"] for row in rows}
    )


def test_demand_forecast_covers_every_service_with_enough_history(spark, folder):
    demand = get_daily_demand(folder)
    history = defaultdict(int)
    for (service, day), bookings in demand.items():
        history[service] += bookings * (day < models.FIRST_FORECAST_DAY)
    days = [models.FIRST_FORECAST_DAY + timedelta(offset) for offset in range(14)]
    expected = [
        {
            "service_name": service,
            "forecast_date": day,
            "actual_bookings": demand[service, day],
        }
        for service in history
        for day in days
        if history[service] >= 20
    ]
    forecasts = models.service_demand_forecast(spark, folder)
    assert_rows(
        forecasts.where("forecast_bookings BETWEEN 0 AND 1000").drop(
            "forecast_bookings"
        ),
        expected,
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    demand = get_daily_demand(sample_folder)
    rows = to_pandas(models.service_demand_forecast(spark, sample_folder))
    naive_forecast = [
        demand[
            service,
            day - timedelta(weeks=1 + (day - models.FIRST_FORECAST_DAY).days // 7),
        ]
        for service, day in zip(rows.service_name, rows.forecast_date)
    ]
    assert rows.forecast_bookings.sum() == pytest.approx(
        rows.actual_bookings.sum(), rel=0.35
    )
    error = rows.forecast_bookings - rows.actual_bookings
    naive_error = naive_forecast - rows.actual_bookings
    assert (error**2).sum() <= 0.8 * (naive_error**2).sum()


def uses(folder):
    """Return each member's services before and after the cutoff, and the candidate services sorted by popularity."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    user_counts = defaultdict(int)
    query = f"""SELECT DISTINCT member_id, service_name, start_time < '2025-06-01' AS early
                FROM {VISITS_SQL} JOIN service_items USING (booking_id)"""
    for row in run_duckdb_query(folder, query):
        (train if row["early"] else holdout)[row["member_id"]].add(row["service_name"])
        user_counts[row["service_name"]] += row["early"]
    return (
        train,
        holdout,
        sorted(
            (name for name in user_counts if user_counts[name] >= 5),
            key=lambda name: (-user_counts[name], name),
        ),
    )


def test_recommendations_are_unused_candidates_sorted_by_score(spark, folder):
    train, _, candidates = uses(folder)
    recs = defaultdict(list)
    for row in collect_rows(
        models.service_recommendations(spark, folder).orderBy("pick_no")
    ):
        recs[row["member_id"]].append(row)
    assert set(recs) <= set(train)
    for member, used in train.items():
        unused = set(candidates) - used
        scores = [row["score"] for row in recs[member]]
        assert [row["pick_no"] for row in recs[member]] == list(
            range(1, min(5, len(unused)) + 1)
        )
        assert len({row["service_name"] for row in recs[member]} & unused) == len(
            recs[member]
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline(spark, sample_folder):
    train, holdout, candidates = uses(sample_folder)
    recs = collect_rows(models.service_recommendations(spark, sample_folder))
    hits = {
        row["member_id"]
        for row in recs
        if row["service_name"] in holdout[row["member_id"]]
    }
    baseline_hits = [
        m
        for m, used in train.items()
        if holdout[m] & set([name for name in candidates if name not in used][:5])
    ]
    assert len(hits) >= 1.25 * len(baseline_hits)


def test_clustering_assigns_every_member_with_visits(spark, folder):
    expected_sql = f"""SELECT member_id, DATE '2025-09-10' - max(start_time)::DATE AS recency_days, count(*) AS num_visits,
                       sum(total) AS spend FROM {VISITS_SQL} WHERE start_time < '2025-09-10' GROUP BY member_id"""
    clusters = models.member_behaviour_clusters(spark, folder)
    assert_rows(
        clusters.where("cluster_no BETWEEN 0 AND 3").drop("cluster_no"),
        run_duckdb_query(folder, expected_sql),
    )


def test_within_cluster_variance_is_low(spark, sample_folder):
    members = to_pandas(models.member_behaviour_clusters(spark, sample_folder))
    points = np.log1p(
        members[["recency_days", "num_visits", "spend"]].astype(float).to_numpy()
    )
    points = (points - points.mean(0)) / points.std(0)
    assert set(members.cluster_no) == {0, 1, 2, 3}
    centroids = np.array(
        [points[members.cluster_no == cluster].mean(0) for cluster in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == members.cluster_no).mean() >= 0.95
    assert ((points - centroids[members.cluster_no]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()


def test_spend_forecast_covers_every_existing_member(spark, folder):
    in_period = "start_time >= '2025-03-01' AND start_time < '2025-09-01'"
    expected_sql = f"""SELECT member_id, coalesce(sum(total) FILTER ({in_period}), 0) AS actual_spend
                   FROM service_members m LEFT JOIN {VISITS_SQL} USING (member_id)
                   WHERE m.created_at < '2025-03-01' GROUP BY ALL"""
    forecasts = models.member_spend_forecast(spark, folder)
    assert_rows(
        forecasts.where("predicted_spend BETWEEN 0 AND 1e9").drop("predicted_spend"),
        run_duckdb_query(folder, expected_sql),
    )


def test_spend_forecast_is_rank_correlated_with_actual_spend(spark, sample_folder):
    ranks = (
        to_pandas(models.member_spend_forecast(spark, sample_folder))
        .astype(float)
        .rank()
    )
    assert ranks.predicted_spend.corr(ranks.actual_spend) >= 0.25


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (models.service_demand_forecast, datetime(2025, 8, 27), "actual_bookings"),
        (models.member_spend_forecast, datetime(2025, 3, 1), "actual_spend"),
    ],
)
def test_bookings_after_cutoff_do_not_leak_into_forecasts(
    spark, sample_folder, tmp_path, query, cutoff, outcome
):
    tables = read_exports(sample_folder)
    tables["service_bookings"] = [
        booking
        for booking in tables["service_bookings"]
        if booking["start_time"] < cutoff
    ]
    assert_rows(
        query(spark, write_exports(tmp_path, **tables)).drop(outcome),
        collect_rows(query(spark, sample_folder)),
    )


@pytest.mark.parametrize(
    "query",
    [
        models.cancellation_risk,
        models.service_demand_forecast,
        models.service_recommendations,
        models.member_behaviour_clusters,
        models.member_spend_forecast,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).count() == 0
