"""Queries that evaluate stored model scores against ground-truth labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from bookvalue.operators import evaluation, score_sketch
from bookvalue.plans import evaluation as jobs
from bookvalue.sources.scratch import new_scratch_path
from bookvalue.sources.tables import load_table, table_path

# Customers contacted before this date form the baseline distribution for score drift.
DRIFT_BASELINE_END = date(2024, 1, 1)

_SCORES_TABLE = "propensity_scores"


def _load_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unpivot_scores(load_table(spark, data_dir, _SCORES_TABLE))


def _run_evaluation_job(spark: SparkSession, data_dir: str) -> evaluation.Evaluation:
    output = new_scratch_path(spark, "evaluation")
    return jobs.evaluate_scores(spark, table_path(data_dir, _SCORES_TABLE), output)


def propensity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base rate, AUC, Brier score, and top-decile lift and capture rate per product."""
    return _run_evaluation_job(spark, data_dir).metrics


def propensity_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gains table of buyers per score decile."""
    return _run_evaluation_job(spark, data_dir).gains


def gains_curve_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's gains curve as arrays for the targeting chart."""
    gains_df, _ = evaluation.evaluate(
        _load_labeled_scores(spark, data_dir), "customer_id"
    )
    return evaluation.gains_curves(gains_df)


def propensity_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates across ten score bins per product."""
    return evaluation.calibration_table(_load_labeled_scores(spark, data_dir))


def propensity_auc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and Brier score per branch and product to find where models rank poorly."""
    branch_scores_df = _load_labeled_scores(spark, data_dir).filter(
        isnotnull("branch_id")
    )
    return evaluation.compute_ranking_metrics(
        branch_scores_df, ["branch_id", "product"]
    )


def propensity_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly calibration, error and score drift for each model."""
    return evaluation.compute_drift_metrics(
        _load_labeled_scores(spark, data_dir), DRIFT_BASELINE_END
    )


def calls_needed_for_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold and call count that capture 25, 50, 75 and 90% of buyers per product."""
    return evaluation.calls_for_capture(_load_labeled_scores(spark, data_dir))


def isotonic_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration; return the calibrated probability per distinct score."""
    output = new_scratch_path(spark, "calibration")
    return jobs.recalibrate_scores(spark, table_path(data_dir, _SCORES_TABLE), output)


def approx_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and buyer capture rate per product without sorting the scores."""
    return score_sketch.approx_score_quality(load_table(spark, data_dir, _SCORES_TABLE))


def churn_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate external churn predictions against actual churn, overall and per product segment."""
    return evaluation.churn_prediction_quality(
        load_table(spark, data_dir, "churn_predictions")
    )
