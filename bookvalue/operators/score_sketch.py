"""Sort-free approximations of score quality metrics, with distribution-independent error bounds."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, percentile_approx, try_divide

from bookvalue.assumptions import PRODUCTS
from bookvalue.functions.numeric import clip
from bookvalue.functions.records import create_constant_df
from bookvalue.operators.evaluation import auc, unpivot_scores, score_counts
from bookvalue.operators.ordering import full_partition_frame, cumulative_frame


def approx_score_quality(
    scores: DataFrame,
    capture_pcts: Sequence[int] = (10, 20, 50),
    num_quantiles: int = 500,
) -> DataFrame:
    """Approximate each product's AUC and capture rates (share of buyers in the top-scored customers).

    Scores are binned at quantiles of the *buyers'* scores, and each quantile value gets its own
    bin. A bin with multiple distinct scores therefore holds at most ``1.2 / num_quantiles`` of the
    buyers. This bounds the capture rate error, and half of it bounds the AUC error.
    """
    probabilities = expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(num_quantiles + 1))})"
    )
    quantiles = dict(
        unpivot_scores(scores)
        .filter(col("label") == 1)
        .groupBy("product")
        .agg(percentile_approx("score", probabilities, 10 * num_quantiles))
        .collect()
    )
    for product in PRODUCTS:
        splits = _bucket_splits(quantiles.get(product.key, [0.0]))
        bucketizer = Bucketizer(
            splits=splits, inputCol=product.propensity, outputCol="_bin"
        )
        scores = (
            bucketizer.transform(scores)
            .withColumn(product.propensity, col("_bin"))
            .drop("_bin")
        )

    # Each product has at most 2 * num_quantiles + 3 bins, few enough for a regular window function.
    score_desc_window = Window.partitionBy("product").orderBy(desc("score"))
    bin_counts = score_counts(unpivot_scores(scores), ["product"]).withColumns(
        {
            "positives_through": F.sum("positives").over(
                cumulative_frame(score_desc_window)
            ),
            "customers_through": F.sum("customers").over(
                cumulative_frame(score_desc_window)
            ),
            "customers_total": F.sum("customers").over(
                full_partition_frame(score_desc_window)
            ),
        }
    )
    metrics = bin_counts.groupBy("product").agg(
        F.sum("customers").alias("customers"),
        F.sum("positives").alias("positives"),
        auc().alias("auc"),
        *(_capture_rate(pct).alias(f"capture_{pct}") for pct in capture_pcts),
    )
    products = create_constant_df(
        scores.sparkSession, [(p.key,) for p in PRODUCTS], product="string"
    )
    return products.join(metrics, "product", "left").fillna(
        0, ["customers", "positives"]
    )


def _bucket_splits(quantiles: list[float]) -> list[float]:
    upper_bounds = (math.nextafter(value, math.inf) for value in quantiles)
    return sorted({-math.inf, *quantiles, *upper_bounds, math.inf})


def _capture_rate(pct: int) -> Column:
    """Return the share of buyers in the top ``pct`` percent, prorating the bin at the cutoff."""
    preceding_count = col("customers_through") - col("customers")
    bin_weight = clip(
        (col("customers_total") * (pct / 100) - preceding_count) / col("customers"),
        0.0,
        1.0,
    )
    return try_divide(F.sum(col("positives") * bin_weight), F.sum("positives"))
