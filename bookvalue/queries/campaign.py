"""Queries that ingest and profile marketing campaign data."""

from pyspark.sql import DataFrame, SparkSession

from bookvalue.operators import campaign, profiling
from bookvalue.plans import campaign as jobs
from bookvalue.plans import deliveries, ingest
from bookvalue.sources.scratch import new_scratch_path
from bookvalue.sources.tables import load_table, table_path

_CONTACTS_TABLE = "campaign_contacts"


def campaign_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the raw campaign files into typed columns with a validation status."""
    lines_path = table_path(data_dir, "campaign_lines")
    return ingest.ingest_campaign_files(
        spark, lines_path, new_scratch_path(spark, "campaign-files")
    )


def campaign_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all quarterly batches and count contacts, buyers and late-arriving records per month."""
    output = new_scratch_path(spark, "contacts")
    contacts_df = deliveries.load_contacts(
        spark, table_path(data_dir, _CONTACTS_TABLE), output
    )
    return campaign.monthly_arrivals(contacts_df)


def campaign_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile; return type, cardinality, missing values and product rate per column."""
    output = new_scratch_path(spark, "profile")
    return jobs.profile_campaign(spark, table_path(data_dir, _CONTACTS_TABLE), output)


def campaign_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per customer with a date-ordered key, leakage-free features and binary labels."""
    output = new_scratch_path(spark, "modelling")
    return jobs.build_modelling_table(
        spark, table_path(data_dir, _CONTACTS_TABLE), output
    )


def campaign_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, stddev, min, max and exact quartiles for the six main numeric columns."""
    return profiling.numeric_summary(load_table(spark, data_dir, _CONTACTS_TABLE))


def campaign_uptake_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term-deposit uptake by occupation, education, holdings, prior outcome, age, etc."""
    return profiling.uptake_by_segment(load_table(spark, data_dir, _CONTACTS_TABLE))


def campaign_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate housing and personal loans, with term-deposit uptake in each cell."""
    return profiling.product_overlap(load_table(spark, data_dir, _CONTACTS_TABLE))


def campaign_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rates for the three products, along with uptake drift."""
    return campaign.monthly_rates(load_table(spark, data_dir, _CONTACTS_TABLE))


def branch_campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptake, lift, calls per sale, and median balance and call duration per branch."""
    branches_df = load_table(spark, data_dir, "branches")
    return campaign.branch_scorecard(
        load_table(spark, data_dir, _CONTACTS_TABLE), branches_df
    )


def approx_campaign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and balance quartiles per branch."""
    return profiling.approx_branch_profile(load_table(spark, data_dir, _CONTACTS_TABLE))
