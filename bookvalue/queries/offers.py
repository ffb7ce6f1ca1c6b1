"""Queries for next-best-offer targeting and expected offer value."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bookvalue.assumptions import HOUSING_LOAN, PERSONAL_LOAN, TERM_DEPOSIT
from bookvalue.operators import offer_reports, offers
from bookvalue.operators.backtest import backtest_targeting
from bookvalue.operators.customer_lists import SearchQuery
from bookvalue.operators.joins import union_all
from bookvalue.operators.offer_allocation import allocate_offers
from bookvalue.operators.offer_balancing import balanced_mix
from bookvalue.plans import deliveries
from bookvalue.plans import offers as jobs
from bookvalue.plans.evaluation import evaluate_scores
from bookvalue.session import run_concurrently
from bookvalue.sources.schemas import BEST_OFFER, PROPENSITIES
from bookvalue.sources.scratch import materialize, new_scratch_path
from bookvalue.sources.tables import load_table, table_path

TARGET_LIST_REQUESTS = (
    SearchQuery("MAN", sort_by="balance", descending=True),
    SearchQuery("mi", sort_by="age"),
)
HOUSING_VALUE_SCENARIOS = (1000, 1500, 3000)
PERSONAL_VALUE_SCENARIOS = (400, 800, 1600)
# Each product's quota is the customer count divided by this value, rounded down.
QUOTA_DIVISORS = {TERM_DEPOSIT: 5, HOUSING_LOAN: 10, PERSONAL_LOAN: 8}

_SCORES_TABLE = "propensity_scores"


def priced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored customers with their offer values, without persisting the result."""
    return offers.with_offers(load_table(spark, data_dir, _SCORES_TABLE))


def next_best_offer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's expected values, best offer and rank for the sales team."""
    output = new_scratch_path(spark, "offers")
    return jobs.recommend_offers(
        spark, table_path(data_dir, _SCORES_TABLE), output
    ).select(
        "customer_id",
        "value_term_deposit",
        "ev_term_deposit",
        "ev_housing_loan",
        "ev_personal_loan",
        *BEST_OFFER,
        "opportunity_rank",
    )


def offer_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cross-sell JSON report and return its flattened values, excluding assumptions."""
    scores_path = table_path(data_dir, _SCORES_TABLE)
    output = new_scratch_path(spark, "report")
    upstream_jobs = (evaluate_scores, jobs.recommend_offers)
    run_concurrently(
        spark, [partial(job, spark, scores_path, output) for job in upstream_jobs]
    )
    report_df = jobs.write_report(spark, output, output, scores_path)
    return report_df.filter(~col("path").startswith("assumptions/"))


def offer_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers and ranks before and after upserting all monthly propensity batches."""
    return deliveries.update_offers(
        spark,
        table_path(data_dir, _SCORES_TABLE),
        table_path(data_dir, "propensity_updates"),
        new_scratch_path(spark, "offer-updates"),
    )


def offer_book_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book size, total, mean and exact median opportunity, and top-decile share."""
    return offer_reports.book_kpis(priced_offers(spark, data_dir))


def offer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count and expected value by best-offer product."""
    return offer_reports.offer_mix(priced_offers(spark, data_dir))


def offer_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize opportunity and observed uptake by age band and occupation."""
    scores_df = load_table(spark, data_dir, _SCORES_TABLE)
    return offer_reports.segment_report(offers.with_offers(scores_df), scores_df)


def offer_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 customers by opportunity as a target list for the sales team."""
    return offers.build_target_list(priced_offers(spark, data_dir))


def target_list_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching target list rows for each search in ``TARGET_LIST_REQUESTS``."""
    targets_df = materialize(offer_target_list(spark, data_dir))
    matches_df = union_all(
        offers.search_target_list(targets_df, search).select(
            lit(request_id).alias("request"), "*"
        )
        for request_id, search in enumerate(TARGET_LIST_REQUESTS, start=1)
    )
    return matches_df.drop(*PROPENSITIES, "nbo_expected_value")


def customer_offer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate offers per customer and per product."""
    return offers.rank_offers(load_table(spark, data_dir, _SCORES_TABLE))


def branch_call_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a target list for each branch, capped at its call capacity."""
    scores_path = table_path(data_dir, _SCORES_TABLE)
    branches_path = table_path(data_dir, "branches")
    return jobs.write_call_lists(
        spark, scores_path, branches_path, new_scratch_path(spark, "call-lists")
    )


def offer_value_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offer mix for nine combinations of assumed housing and personal loan values."""
    scenarios = list(product(HOUSING_VALUE_SCENARIOS, PERSONAL_VALUE_SCENARIOS))
    return offer_reports.value_sensitivity(
        load_table(spark, data_dir, _SCORES_TABLE), scenarios
    )


def offer_value_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offer mix at the lowest loan values that give each loan a 30% best-offer share."""
    return balanced_mix(load_table(spark, data_dir, _SCORES_TABLE))


def offer_quota_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate at most one offer per customer, highest value first, subject to product quotas."""
    scores_df = load_table(spark, data_dir, _SCORES_TABLE)
    customer_count = scores_df.count()
    return allocate_offers(
        scores_df, {item: customer_count // n for item, n in QUOTA_DIVISORS.items()}
    )


def approx_opportunity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff and value share of the top 1, 5, 10, 20 and 50% of the book."""
    return offer_reports.approx_concentration(priced_offers(spark, data_dir))


def targeting_value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest term-deposit earnings when targeting by expected value, propensity or balance."""
    return backtest_targeting(load_table(spark, data_dir, "propensity_scores"))
