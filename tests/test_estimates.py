"""Validate sketches against exact counts and evaluate models on held-out data."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from tests.builders import (
    make_df,
    make_payload,
    count_by,
    make_transactions_df,
    make_txn,
)
from tests.compare import connect_duckdb
from tillstream.analytics import sketches
from tillstream.models import forecast, fraud_score, habits, segments, thresholds
from tillstream.models.traits import transaction_traits
from tillstream.monitors.heavy_merchants import approx_heavy_merchants
from tillstream.operators.projections import with_parsed
from tillstream.schema import UNLABELLED_FIELDS
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_transactions
from tillstream.sql_terms import HAS_CARD, MESSAGES, TRANSACTIONS


@pytest.fixture
def tables(data_dir):
    return str(data_dir / "sf0.01")


def run_reference_sql(tables_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def area_under_curve(scored_df, score_col: str) -> float:
    labelled = (
        scored_df.where(col("is_fraud").isin("Yes", "No"))
        .select("is_fraud", score_col)
        .toArrow()
        .to_pandas()
    )
    fraud_ranks = labelled[score_col].rank()[labelled.is_fraud == "Yes"]
    return (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(labelled) - len(fraud_ranks)
    )


def test_approx_active_cards_is_close_to_exact_counts(spark, tables):
    sql = f"""SELECT merchant_name, coalesce(txn_year, 'all'), count(*), count(DISTINCT (user_id, card))
        FROM ({TRANSACTIONS}) WHERE {HAS_CARD} AND merchant_name <> '' AND txn_date IS NOT NULL
        GROUP BY merchant_name, ROLLUP (txn_year)"""
    exact_counts = {row[:3]: row[3] for row in run_reference_sql(tables, sql)}
    estimates = {
        row[:3]: row[3] for row in sketches.approx_active_cards(spark, tables).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(1, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_merged_sketches_count_overlapping_cards_once(spark):
    def build_sketch(start_id: int):
        user_ids = explode(
            sequence(lit(start_id), lit(start_id + 59_999)).cast("array<string>")
        )
        return sketches.yearly_card_sketches(
            make_transactions_df(spark, [make_txn()]).withColumn("user_id", user_ids)
        )

    for row in sketches.active_cards(
        build_sketch(0).union(build_sketch(40_000))
    ).collect():
        assert (row.txn_count, row.cards_estimate) == (
            120_000,
            pytest.approx(100_000, rel=0.05),
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    sql = f"SELECT mcc, list(usd) FROM ({TRANSACTIONS}) WHERE is_fraud = 'No' AND mcc <> '' AND usd > 0 GROUP BY 1"
    amounts_by_mcc = dict(run_reference_sql(tables, sql))
    for row in sketches.approx_amount_quantiles(spark, tables).collect():
        amounts = amounts_by_mcc.pop(row.mcc)
        assert row.txn_count == len(amounts)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts)
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[name] for amount in amounts)
                >= (quantile - 0.002) * len(amounts) - 1
            )
    assert not amounts_by_mcc


def test_heavy_merchants_includes_frequent_and_excludes_rare_merchants(spark, tables):
    sql = f"SELECT merchant_name, count(*) FROM ({MESSAGES}) WHERE merchant_name <> '' GROUP BY 1"
    exact_counts = dict(run_reference_sql(tables, sql))
    total = sum(exact_counts.values())
    reported = approx_heavy_merchants(spark, tables).collect()
    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in reported
    }
    for name, estimate, msg_count in reported:
        assert (
            msg_count == total
            and exact_counts[name] >= 0.003 * total
            and abs(estimate - exact_counts[name]) <= 0.001 * total
        )


def test_fraud_model_ranks_holdout_year_without_label_leakage(spark, tables, tmp_path):
    scored_df = fraud_score.fraud_score_model(spark, tables)
    assert [(scored_df.count(),)] == run_reference_sql(
        tables, f"SELECT count(*) FROM ({TRANSACTIONS}) WHERE year(txn_date) >= 2023"
    )
    assert area_under_curve(scored_df, "fraud_score") >= 0.85

    corrupted_label = when(col("txn_year") == "2023", "Yes").otherwise(col("is_fraud"))
    relabelled_df = load_transactions(spark, tables).withColumn(
        "is_fraud", corrupted_label
    )
    rescored_df = fraud_score.train_and_score_transactions(
        relabelled_df, date(2023, 1, 1), str(tmp_path / "model")
    )
    assert count_by(rescored_df, *UNLABELLED_FIELDS, "fraud_score") == count_by(
        scored_df, *UNLABELLED_FIELDS, "fraud_score"
    )


def test_fraud_model_ranks_unseen_messages(spark, tables):
    scored_df = fraud_score.stream_fraud_scoring(spark, tables)
    assert [(scored_df.count(),)] == run_reference_sql(
        tables, f"SELECT count(record) FROM ({MESSAGES})"
    )
    assert area_under_curve(scored_df, "fraud_score") >= 0.85


@pytest.mark.parametrize(
    "training", [[], [make_txn()] * 3], ids=["no rows", "one class"]
)
def test_fraud_scoring_handles_edge_cases_and_recovers_from_crash(
    spark, rig, tmp_path, training
):
    model_path = str(tmp_path / "model")
    fraud_score.train_fraud_model(make_transactions_df(spark, training), model_path)
    rig.send(
        make_payload(),
        b"{}",
        make_payload(mcc="unseen", amount="$999999999.99"),
        b"text",
    )
    rig.run(fraud_score.start_fraud_scoring, model_path=model_path)
    rig.forget_last_commit()
    rig.send(make_payload(is_fraud="Yes"))
    rig.run(fraud_score.start_fraud_scoring, model_path=model_path)
    output_df = read_folder(spark, rig.output, fraud_score.SCORES_LAYOUT).orderBy(
        "msg_offset"
    )
    scores = [row.fraud_score for row in output_df.collect()]
    assert (
        len(scores) == 4
        and scores[0] == scores[-1]
        and all(0 <= score <= 1 for score in scores)
    )


def test_threshold_curve_accumulates_from_highest_score(spark):
    rows = [
        ("Yes", "$5.00", 1.0),
        ("No", "$1.00", 0.8),
        ("Yes", "n/a", 0.3),
        ("No", None, 0.0),
        (None, "$9.00", 0.9),
    ]
    curve_df = thresholds.threshold_curve(
        make_df(spark, rows, "is_fraud string, amount string, fraud_score double"), 4
    )
    assert set(count_by(curve_df)) == {
        (0.75, 2, 1, 1 / 2, 1 / 2, 5),
        (0.25, 3, 2, 2 / 3, 1, 5),
        (0, 4, 2, 1 / 2, 1, 5),
    }


def test_anomaly_scores_detect_fraud_without_labels(spark, tables):
    scored_df = habits.unusual_behaviour_scores(spark, tables)
    assert area_under_curve(scored_df, "unusualness") >= 0.85


def test_anomaly_score_depends_on_cardholder_history(spark):
    rows = [make_txn(user_id="local")] * 50 + [
        make_txn(user_id="abroad", merchant_state="BB")
    ] * 50
    rows += [
        make_txn(user_id="local", merchant_state="BB"),
        dict.fromkeys(make_txn()) | {"user_id": "blank"},
    ]
    scored_df = habits.with_unusualness(make_transactions_df(spark, rows))
    by_user_state = {
        (row.user_id, row.merchant_state): row for row in scored_df.collect()
    }
    assert (
        by_user_state["local", "BB"].unusualness
        > by_user_state["abroad", "BB"].unusualness + 1
    )
    assert by_user_state["local", "BB"].main_departure == "place"
    assert all(0 <= row.unusualness < 100 for row in by_user_state.values())


def test_unseen_values_score_equally_and_every_listed_error_contributes(spark):
    rows = [make_txn(errors="Late")] * 200 + [
        make_txn(merchant_state=f"S{i}", errors="Late") for i in range(5000)
    ]
    scored_df = habits.with_unusualness(
        make_transactions_df(spark, [*rows, make_txn(errors="Late, Bad PIN")])
    )
    assert (
        len(
            count_by(
                scored_df.where("merchant_state <> 'AA'").select(
                    F.round("unusualness", 6)
                )
            )
        )
        == 1
    )
    assert scored_df.where("errors <> 'Late'").first().main_departure == "error_kind"


@pytest.mark.parametrize("rows_per_block", [3, 1024])
def test_anomaly_scores_use_full_history_regardless_of_block_size(
    spark, rows_per_block
):
    # The long error traces are synthetic and differ only in their last character.
    errors = [
        "",
        None,
        " , ",
        "Late",
        "Late,late",
        "Bad PIN, Late",
        "x" * 500 + "1",
        "x" * 500 + "2",
    ]
    choices = {
        "user_id": ["fleet", "fleet", "fleet", "1", "2", "", None],
        "use_chip": ["Chip", "chip", "Swipe", None],
        "mcc": ["5411", "5812", ""],
        "merchant_state": ["AA", "BB", "y" * 100, None],
        "txn_time": ["6:26", "23:10", "24:61"],
        "amount": ["$10.00", "($10.00)", "$900.00", "n/a"],
        "errors": errors,
    }
    rng = np.random.default_rng(0)
    rows = [
        make_txn(
            **{
                name: values[rng.integers(len(values))]
                for name, values in choices.items()
            }
        )
        for _ in range(300)
    ]
    rows += rows[:40]
    scored_df = habits.with_unusualness(
        make_transactions_df(spark, rows), rows_per_block
    )
    scored_rows = scored_df.withColumn("traits", transaction_traits()).collect()
    expected_rows = Counter(tuple(row.values()) for row in rows if row["user_id"])
    assert Counter(row[: len(make_txn())] for row in scored_rows) == expected_rows

    txn_counts = Counter(row.user_id for row in scored_rows)
    global_freq = Counter(feature for row in scored_rows for feature in row.traits)
    user_freq = Counter(
        (row.user_id, feature) for row in scored_rows for feature in row.traits
    )

    def surprisal(user_id, feature):
        return -np.log(
            (
                user_freq[user_id, feature]
                - 1
                + 20 * global_freq[feature] / len(scored_rows)
            )
            / (txn_counts[user_id] - 1 + 20)
        )

    def excess_surprisal(user_id, feature):
        trait_keys = [
            key
            for key in user_freq
            if (key[0], key[1].trait) == (user_id, feature.trait)
        ]
        baseline = np.average(
            [surprisal(*key) for key in trait_keys],
            weights=[user_freq[key] for key in trait_keys],
        )
        return surprisal(user_id, feature) - baseline

    for row in scored_rows:
        assert row.history_rows == txn_counts[row.user_id]
        assert row.unusualness == pytest.approx(
            sum(surprisal(row.user_id, feature) for feature in row.traits), rel=1e-12
        )
        assert (
            row.main_departure
            == max(
                (excess_surprisal(row.user_id, feature), feature.trait)
                for feature in row.traits
            )[1]
        )


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest within-cluster sum of squares over random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(300):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(15):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segmentation_cost_is_close_to_best_kmeans_cost(spark, data_dir, scale):
    sql = f"""SELECT user_id, avg(ln(usd)), avg((use_chip IS NOT DISTINCT FROM 'Online')::INT),
        avg((hour(moment) >= 18)::INT) FROM ({TRANSACTIONS})
        WHERE is_fraud = 'No' AND user_id <> '' AND moment IS NOT NULL AND usd > 0
        GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1"""
    expected = run_reference_sql(str(data_dir / scale), sql)
    rows = (
        segments.cardholder_segments(spark, str(data_dir / scale))
        .orderBy("user_id")
        .collect()
    )
    assert [row[:4] for row in rows] == [pytest.approx(row) for row in expected]

    features = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    cost = sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in range(5)
    )
    assert cost <= 1.3 * best_kmeans_cost(points, 5)


@pytest.mark.parametrize("holders", [0, 1, 3])
def test_segmentation_handles_fewer_cardholders_than_segments(spark, holders):
    rows = [make_txn(user_id=str(user_id)) for user_id in range(holders)] * 10
    assert (
        count_by(
            segments.segment_cardholders(make_transactions_df(spark, rows)), "segment"
        ).total()
        == holders
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, tables):
    sql = f"""SELECT coalesce(merchant_state, ''), isodow(txn_date), count(*) FROM ({TRANSACTIONS})
        WHERE is_fraud = 'No' AND txn_date BETWEEN '2023-11-27' AND '2023-12-03' GROUP BY 1, 2"""
    last_week = {row[:2]: row[2] for row in run_reference_sql(tables, sql)}
    rows = forecast.forecast_daily_volume(spark, tables).collect()
    model_sse = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    naive_sse = sum(
        (actual - last_week.get((state, day.isoweekday()), 0)) ** 2
        for state, day, actual, _ in rows
    )
    assert model_sse <= 0.9 * naive_sse

    train_df = (
        with_parsed(load_transactions(spark, tables), "txn_date")
        .where("txn_date < '2023-12-04'")
        .drop("txn_date")
    )
    train_only_forecast = forecast.forecast_volumes(
        train_df, date(2023, 12, 4)
    ).collect()
    assert {(row[0], row[1], row[3]) for row in train_only_forecast} == {
        (row[0], row[1], row[3]) for row in rows
    }


def test_forecast_is_zero_for_inactive_state(spark):
    rows = [
        make_txn(datetime(2001, 1, 1), merchant_state=None),
        make_txn(datetime(2023, 12, 5), merchant_state="NEW"),
    ]
    forecast_df = forecast.forecast_volumes(
        make_transactions_df(spark, rows), date(2023, 12, 4)
    )
    assert count_by(
        forecast_df, "merchant_state", "actual_count", "forecast_count"
    ) == {("", 0, 0.0): 28}
