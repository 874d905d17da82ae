"""Tests for model accuracy on holdout data, data leakage and edge-case handling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.odd_tables import write_tables
from tillwatch.models import scorecard, segments
from tillwatch.models.explanations import explain_scores
from tillwatch.models.indicators import BANK_INDICATORS, bank_indicators
from tillwatch.models.scorecard import Scorecard
from tillwatch.operators.risk import SIGNALS
from tillwatch.plans import training
from tillwatch.queries import models
from tillwatch.queries.inputs import read_bank_transactions, table_paths
from tillwatch.sources.readers import read_table


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(pdf: pd.DataFrame, score_col: str) -> float:
    """Compute ROC AUC over all (fraud, legitimate) row pairs, counting ties as half."""
    fraud_scores, legit_scores = (
        pdf[pdf.is_fraud == label][score_col].to_numpy() for label in (1, 0)
    )
    return (np.sign(fraud_scores[:, None] - legit_scores).mean() + 1) / 2


def write_modified_tables(
    output_dir, rows_by_table, table_name, predicate, **overrides
) -> str:
    """Write all tables, applying ``overrides`` to the matching rows of ``table_name``."""
    modified_rows = [
        {**row, **overrides} if predicate(row) else row
        for row in rows_by_table[table_name]
    ]
    assert modified_rows != rows_by_table[table_name]
    return write_tables(output_dir, {**rows_by_table, table_name: modified_rows})


def after_mid_april(column):
    return lambda row: str(row[column]) > "2024-04-15"


@pytest.fixture(scope="module")
def bank_run(spark, sample_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("bank-model"))
    input_paths = table_paths(sample_dir, "bank_transactions", "bank_customers")
    training.train_bank_model(spark, *input_paths, output_dir)
    return output_dir


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_learned_weights_minimize_regularized_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = np.array(
        connect_duckdb(data_dir).sql(models.LABELLED_SIGNALS_SQL).fetchall()
    )
    labels = rows[:, 0]
    signals = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    terms_pdf = to_pandas(models.learned_risk_weights(spark, data_dir)).set_index(
        "term"
    )
    terms_pdf = terms_pdf.loc[["intercept", *SIGNALS]]
    weights = terms_pdf.weight.to_numpy()
    errors = 1 / (1 + np.exp(-signals @ weights)) - labels
    gradient = signals.T @ errors / len(rows) + 2 * 0.00005 * np.append(0, weights[1:])
    assert np.abs(gradient).max() < 1e-6
    assert terms_pdf.on_count.tolist() == signals.sum(axis=0).tolist()


def test_single_class_training_data_yields_constant_model(spark, tmp_path):
    train_df = spark.createDataFrame(
        [(0, 0), (1, 0), (1, 2)], "signal int, is_fraud int"
    )
    assert (
        collect_sorted_rows(
            Scorecard.fit(train_df, ["signal"]).save(spark, str(tmp_path))
        )
        == []
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    train_df.select(Scorecard.load(spark, str(tmp_path)).probability())
                )
            )
        )
        == 1
    )


def test_bank_model_holdout_auc_meets_threshold_and_matches_report(spark, bank_run):
    scores_pdf = to_pandas(spark.read.parquet(f"{bank_run}/scores"))
    assert scores_pdf.tx_id.is_unique and scores_pdf.ts.dt.date.nunique() == 30
    assert scores_pdf.score.between(0, 1).all() and auc(scores_pdf, "score") >= 0.9
    reported_metrics = spark.read.parquet(f"{bank_run}/quality").first()
    assert reported_metrics.auc == pytest.approx(auc(scores_pdf, "score"))


def test_saved_model_reproduces_holdout_scores(spark, sample_dir, bank_run, tmp_path):
    input_paths = table_paths(sample_dir, "bank_transactions", "bank_customers")
    scores_df = training.score_bank_model(
        spark, *input_paths, f"{bank_run}/model", str(tmp_path)
    )
    holdout_df = spark.read.parquet(f"{bank_run}/scores").select("tx_id", "score")
    rescored_df = scores_df.join(holdout_df, "tx_id", "left_semi")
    assert_same_rows(
        rescored_df.select("tx_id", "score"), collect_sorted_rows(holdout_df)
    )


def test_explanations_list_top_weighted_indicators_for_high_scores(
    spark, bank_run, tmp_path
):
    scores_path = f"{bank_run}/scores"
    model_path = f"{bank_run}/model"
    reasons_pdf = to_pandas(
        training.explain_bank_scores(spark, scores_path, model_path, str(tmp_path))
    )
    weights = Scorecard.load(spark, model_path).weights
    high_scores_pdf = to_pandas(spark.read.parquet(scores_path).where("score >= 0.5"))
    assert len(high_scores_pdf) > 50 and set(reasons_pdf.tx_id) == set(
        high_scores_pdf.tx_id
    )
    for row in high_scores_pdf.to_dict("records"):
        active_indicators = sorted(
            (name for name in BANK_INDICATORS if row[name]),
            key=weights.get,
            reverse=True,
        )
        tx_reasons_pdf = reasons_pdf[reasons_pdf.tx_id == row["tx_id"]].sort_values(
            "reason_no"
        )
        assert tx_reasons_pdf.indicator.tolist() == [
            name for name in active_indicators[:3] if weights[name] > 0
        ]
        logit_without_top = weights["intercept"] + sum(
            map(weights.get, active_indicators[1:])
        )
        assert tx_reasons_pdf.score_without.iloc[0] == pytest.approx(
            1 / (1 + np.exp(-logit_without_top))
        )


def test_explanations_cover_all_high_scores_not_only_holdout(
    spark, sample_dir, bank_run, tmp_path
):
    input_paths = table_paths(sample_dir, "bank_transactions", "bank_customers")
    scores_df = training.score_bank_model(
        spark, *input_paths, f"{bank_run}/model", str(tmp_path)
    )
    explained_df = models.fraud_score_explanations(spark, sample_dir).where(
        "reason_no = 1"
    )
    assert collect_sorted_rows(explained_df, "tx_id") == collect_sorted_rows(
        scores_df.where("score >= 0.5"), "tx_id"
    )


def test_high_score_without_positive_indicator_is_attributed_to_intercept(spark):
    model = Scorecard({"intercept": 2.0, "a": -1.0, "b": 1.0, "c": 2.0}, {})
    indicators_df = spark.range(2).selectExpr("id", "1 AS a", "id AS b", "id AS c")
    reasons_df = explain_scores(
        indicators_df, model, dict.fromkeys("abc", ""), max_reasons=1
    )
    assert collect_sorted_rows(reasons_df, "id", "reason_no", "indicator") == [
        (0, 1, "intercept"),
        (1, 1, "c"),
    ]


def test_fit_raises_when_not_converged(spark, odd_dir, monkeypatch):
    for module in (scorecard, segments):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(segments, "MAX_STARTS", 2)
    for query in (models.learned_risk_weights, models.account_segments):
        with pytest.raises(RuntimeError, match="did not settle"):
            query(spark, odd_dir)


def test_bank_indicators_do_not_leak_future_data(spark, either_slicing, odd_dir):
    tx_df = read_bank_transactions(spark, odd_dir)
    customers_df = read_table(spark, odd_dir, "bank_customers")
    cutoff_filter = "ts < '2024-03-10 03:00:00' OR ts IS NULL"
    columns = ("tx_id", *BANK_INDICATORS)
    full_history_result = collect_sorted_rows(
        bank_indicators(tx_df, customers_df).where(cutoff_filter), *columns
    )
    assert (
        collect_sorted_rows(
            bank_indicators(tx_df.where(cutoff_filter), customers_df), *columns
        )
        == full_history_result
    )


def test_card_model_is_comparable_to_rule_baseline_and_calibrated(spark, sample_dir):
    scores_pdf = to_pandas(models.card_fraud_classifier(spark, sample_dir))
    labelled_pdf = scores_pdf[scores_pdf.is_fraud.isin([0, 1])]
    assert auc(scores_pdf, "probability") >= auc(scores_pdf, "propensity") - 0.03
    assert (
        1 / 1.5 <= labelled_pdf.probability.mean() / labelled_pdf.is_fraud.mean() <= 1.5
    )


@pytest.mark.parametrize(
    "query, name, where",
    [
        (models.bank_fraud_classifier, "bank_transactions", after_mid_april("ts")),
        (
            models.card_fraud_classifier,
            "card_transactions",
            after_mid_april("timestamp"),
        ),
        (models.transaction_anomaly_scores, "bank_transactions", lambda row: True),
    ],
    ids=["bank", "card", "anomaly"],
)
def test_unseen_labels_do_not_leak_into_scores(
    spark, odd_dir, odd_rows, tmp_path, query, name, where
):
    relabelled_dir = write_modified_tables(tmp_path, odd_rows, name, where, is_fraud=1)
    scores = collect_sorted_rows(query(spark, odd_dir).drop("is_fraud"))
    assert scores and not any(None in row for row in scores)
    assert collect_sorted_rows(query(spark, relabelled_dir).drop("is_fraud")) == scores


def test_anomaly_scores_meet_auc_threshold(spark, sample_dir):
    assert (
        auc(
            to_pandas(models.transaction_anomaly_scores(spark, sample_dir)),
            "anomaly_score",
        )
        >= 0.85
    )


@pytest.mark.parametrize("all_alike", [False, True])
def test_flags_exactly_top_one_percent_of_anomaly_scores(
    spark, either_slicing, odd_rows, tmp_path, all_alike
):
    uniform_rows = [{"tx_id": tx_id, "account_id": "A"} for tx_id in range(201)]
    ledger_rows = uniform_rows if all_alike else odd_rows["bank_transactions"]
    data_dir = write_tables(tmp_path, {**odd_rows, "bank_transactions": ledger_rows})
    scores_pdf = to_pandas(models.transaction_anomaly_scores(spark, data_dir))
    ranked_pdf = scores_pdf.sort_values(
        ["anomaly_score", "tx_id"], ascending=[False, True]
    )
    expected = [True] * 3 + [False] * 198 if all_alike else [True] * 9 + [False] * 891
    assert ranked_pdf.flagged.tolist() == expected


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_dir, tmp_path
):
    input_paths = table_paths(sample_dir, "bank_transactions")
    accounts_df = training.segment_accounts(spark, *input_paths, str(tmp_path))
    accounts_pdf = to_pandas(accounts_df)
    features = accounts_pdf[list(segments.FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled[accounts_pdf.segment == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == accounts_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(accounts_pdf)), accounts_pdf.segment].sum()
        <= 0.7 * (scaled**2).sum()
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    assert_same_rows(
        segments.assign_segments(accounts_df.drop("segment"), model),
        collect_sorted_rows(accounts_df),
    )


def test_segment_features_match_sql_on_edge_cases(spark, odd_dir):
    profiles_df = models.account_segments(spark, odd_dir).drop("segment")
    assert_matches_sql(profiles_df, models.ACCOUNT_PROFILES_SQL, odd_dir)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_each_distinct_profile_gets_a_segment_despite_imbalance(spark, tmp_path, kinds):
    amounts = [1.0] * 200 + [10.0**exponent for exponent in range(1, kinds)]
    ledger_rows = [
        {"tx_id": 10 * account_id + i, "account_id": str(account_id), "amount": amount}
        for account_id, amount in enumerate(amounts)
        for i in range(10)
    ]
    segments_df = models.account_segments(
        spark, write_tables(tmp_path, {"bank_transactions": ledger_rows})
    )
    assert set(collect_sorted_rows(segments_df, "segment")) == {
        (segment_id,) for segment_id in range(kinds)
    }


def test_forecast_beats_naive_baseline_and_reports_correct_error_ratio(
    spark, sample_dir, tmp_path
):
    input_paths = table_paths(sample_dir, "monthly_sales", "stores")
    backtest_pdf = to_pandas(
        training.backtest_sales_forecast(spark, *input_paths, str(tmp_path))
    )
    errors = (
        backtest_pdf[["forecast", "naive_forecast"]]
        .sub(backtest_pdf.actual_sales, axis=0)
        .abs()
        .sum()
    )
    reported_metrics = spark.read.parquet(f"{tmp_path}/errors").first()
    assert len(backtest_pdf) >= 300 and errors.forecast <= 0.6 * errors.naive_forecast
    assert reported_metrics.error_ratio == pytest.approx(
        errors.forecast / errors.naive_forecast
    )


def test_forecast_covers_edge_case_stores_without_holdout_leakage(
    spark, odd_dir, odd_rows, tmp_path
):
    forecasts_df = models.sales_forecast(spark, odd_dir)
    assert_matches_sql(
        forecasts_df.drop("forecast"), models.NAIVE_FORECAST_SQL, odd_dir
    )
    assert np.isfinite(to_pandas(forecasts_df).forecast).all()

    def is_holdout(row):
        return row["month"] >= "2023-12" and row["online_sales"] is not None

    restated_dir = write_modified_tables(
        tmp_path, odd_rows, "monthly_sales", is_holdout, online_sales=-1e6
    )
    rerun_df = models.sales_forecast(spark, restated_dir)
    assert_same_rows(
        rerun_df.drop("actual_sales"),
        collect_sorted_rows(forecasts_df.drop("actual_sales")),
    )
