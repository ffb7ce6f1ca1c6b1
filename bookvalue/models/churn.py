"""Random forest churn classifier with out-of-fold predictions."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, lower, trim, when

from bookvalue.assumptions import DEFAULT_SEED
from bookvalue.functions.draws import random_group
from bookvalue.models.training_data import FEATURES, cached_for_training, feature_vector
from bookvalue.operators.account_features import ENGINEERED_FEATURES
from bookvalue.operators.joins import union_all
from bookvalue.session import run_concurrently

_LOG = logging.getLogger(__name__)

_ACCOUNT_FEATURES = (
    "credit_score",
    "age",
    "tenure",
    "balance",
    "products_number",
    "credit_card",
    "active_member",
    "estimated_salary",
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each fold is scored by a model trained on the other folds."""

    trees: int = 50
    depth: int = 7
    min_leaf_rows: int = 10
    feature_share: float = 0.35
    folds: int = 3
    seed: int = DEFAULT_SEED


def predict_churn(
    accounts: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score accounts, which must have their engineered features but may have a null ``churn`` label.

    Adds ``label`` and ``churn_probability``, plus the same prediction in the scoring tool's format:
    the predicted class (``predicted_value``) and its probability (``prediction_confidence``).
    """
    gender = lower(trim("gender"))
    prepared = accounts.withColumns(
        {
            "_is_female": when(gender == "female", 1).when(gender == "male", 0),
            "label": when(col("churn").isin(0, 1), col("churn")),
            "_fold": random_group(
                "customer_id", settings.seed, "churn fold", settings.folds
            ),
        }
    )
    feature_cols = (*_ACCOUNT_FEATURES, *ENGINEERED_FEATURES, "_is_female")
    encoded = prepared.select("*", feature_vector(feature_cols))
    labelled = encoded.filter(isnotnull("label")).select(
        "customer_id", "_fold", "label", FEATURES
    )
    with cached_for_training(labelled, "customer_id", labelled.count()) as cached:
        fold_jobs = [
            partial(_score_fold, encoded, cached, fold, settings)
            for fold in range(settings.folds)
        ]
        scored = union_all(run_concurrently(accounts.sparkSession, fold_jobs))

    probability = col("churn_probability")
    return scored.drop("_is_female", "_fold", FEATURES).withColumns(
        {
            "predicted_value": (probability > 0.5).cast("int"),
            "prediction_confidence": when(probability > 0.5, probability).otherwise(
                1 - probability
            ),
        }
    )


def _score_fold(
    encoded: DataFrame, labelled: DataFrame, fold: int, settings: ForestSettings
) -> DataFrame:
    """Score one fold with a model trained on the others, or their base rate if a class is missing."""
    in_fold = col("_fold") == fold
    holdout = encoded.filter(in_fold)
    training = labelled.filter(~in_fold)
    base_rate = training.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        _LOG.warning(
            "too few labels for the forest of fold %d; using the base rate", fold
        )
        return holdout.withColumn(
            "churn_probability", coalesce(lit(base_rate), lit(0.5))
        )

    model = RandomForestClassifier(
        featuresCol=FEATURES,
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
    ).fit(training)
    probability = vector_to_array(col("_chances"))[1]
    return (
        model.transform(holdout)
        .withColumn("churn_probability", probability)
        .drop("_chances")
    )
