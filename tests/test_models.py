"""Evaluate the models on held-out data."""

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from gatesift.models.blocking import predict_blocks, score_blocks
from gatesift.models.forecast import forecast_hourly_ips
from gatesift.models.listing import predict_listing
from gatesift.models.templates import mine_templates
from gatesift.plans.curation import Curation
from gatesift.queries import models
from tests.builders import at, event, make_df, request, rows, table
from tests.comparison import fetch


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_saved_block_model_predicts_held_out_events(spark, sample_dir, tmp_path):
    predictions = (
        models.predict_firewall_block(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    holdout_sql = "-- with: firewall_matches\nSELECT 1 FROM firewall_matches WHERE action <> '' AND datetime >= '2025-03-22'"
    assert len(predictions) == len(fetch(sample_dir, holdout_sql))
    assert area_under_curve(predictions.blocked, predictions.probability) > 0.75
    unseen_df = table(
        spark, "firewall_events", [{}, event(clientRequestPath="/🦊" * 999)]
    )
    assert all(
        0 < prob < 1
        for prob in rows(
            score_blocks(unseen_df, f"{tmp_path}/block_model"), "probability"
        )
    )


def test_block_model_has_no_temporal_or_target_leakage(spark, tmp_path):
    train = [event(time=at(-n), clientRequestPath="/.env") for n in range(1, 20)]
    train += [
        event(time=at(-n), clientRequestPath="/home", action="log")
        for n in range(1, 20)
    ]
    holdout = [
        event(
            time=at(n),
            clientRequestPath="/home",
            edgeResponseStatus=400 + n,
            source=f"{n}",
        )
        for n in range(99)
    ]
    predictions_df = predict_blocks(
        table(spark, "firewall_events", train + holdout), at(0), f"{tmp_path}/model"
    )
    (probability,) = set(rows(predictions_df, "probability"))
    assert probability < 0.2


def test_listing_prediction_is_independent_of_own_label(spark):
    requests = [
        request(f"ip{n}", edgeResponseStatus=404 if n % 2 else 200) for n in range(40)
    ]
    requests_df = table(spark, "http_requests", requests)

    def predict_ip1_probability(listed_ids: range) -> float:
        feeds_df = make_df(
            spark,
            "feed string, entry string",
            [("Blocklist", f"ip{n}") for n in listed_ids],
        )
        return dict(
            rows(predict_listing(requests_df, feeds_df), "clientIP", "probability")
        )["ip1"]

    assert predict_ip1_probability(range(1, 40, 2)) == pytest.approx(
        predict_ip1_probability(range(3, 40, 2))
    )


def test_forecast_ignores_past_outliers_and_future_data(spark):
    ips_per_day = {day: 2 for day in range(21)} | {3: 50, 21: 9}
    requests = [
        request(f"ip{n}", at(days=day, hours=1))
        for day, count in ips_per_day.items()
        for n in range(count)
    ]
    forecast_df = forecast_hourly_ips(
        table(spark, "http_requests", requests), at(0), 21 * 24, 2
    )
    assert sorted(rows(forecast_df)) == [
        (at(days=21), 0, 0.0),
        (at(days=21, hours=1), 9, 2.0),
    ]


def test_templates_wildcard_variable_parts_and_count_served_requests(spark):
    probes = [
        *(f"/backup/site{n}.sql" for n in range(7)),
        *(f"/app{n}/.env" for n in range(6)),
        "/one-off",
        "",
    ]
    requests = [request(path=path, edgeResponseStatus=404) for path in [*probes, None]]
    requests += [request(path="/backup/schema.sql"), request(path="/docs/intro.html")]
    assert rows(
        mine_templates(table(spark, "http_requests", requests)),
        "template",
        "paths",
        "served_requests",
    ) == [
        ("/backup/*.sql", 7, 1),
        ("/*/.env", 6, 0),
        (None, 2, 0),
    ]


def test_small_template_set_covers_unseen_probe_paths(spark, sample_dir):
    requests_df = Curation.of(spark, sample_dir).requests
    is_train = F.col("datetime") < at(0)
    patterns = list(
        filter(None, rows(mine_templates(requests_df.where(is_train)), "regex"))
    )
    error_paths_df = requests_df.where(
        ~is_train & (F.col("edgeResponseStatus") >= 400)
    ).select("clientRequestPath")
    unseen_paths_df = error_paths_df.subtract(
        requests_df.where(is_train).select("clientRequestPath")
    )
    match_flags = rows(
        unseen_paths_df.select(F.col("clientRequestPath").rlike("|".join(patterns)))
    )
    assert len(patterns) <= 30 and len(match_flags) > 100
    assert np.mean(match_flags) > 0.95
