"""Prepare campaign contacts and aggregate their results. Duplicate records are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, count_if, lit, try_divide

from bookvalue.assumptions import PRODUCTS, TERM_DEPOSIT
from bookvalue.functions.numeric import or_zero
from bookvalue.functions.periods import period_start
from bookvalue.functions.text import yes_flag
from bookvalue.operators.distribution import frequency_table, quantile
from bookvalue.operators.ordering import preceding_rows_frame, with_row_number
from bookvalue.sources.scratch import materialize

LABELS = tuple(product.key for product in PRODUCTS)
FIRST_CUSTOMER_NUMBER = 100_000


def purchase_flag() -> Column:
    """Return 1 if the contact bought the term deposit, else 0."""
    return yes_flag(TERM_DEPOSIT.outcome)


def with_labels(contacts: DataFrame) -> DataFrame:
    """Add a 0/1 label column named after each product."""
    return contacts.withColumns(
        {product.key: yes_flag(product.outcome) for product in PRODUCTS}
    )


def deduplicate_and_label_contacts(contacts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per contact, with the given columns and the three labels.

    Records with the same ``contact_id`` are exact duplicates, so columns are pruned first and
    each task deduplicates its partition before the shuffle.
    """
    output_columns = dict.fromkeys(("contact_id", *columns, *LABELS))
    return with_labels(contacts).select(*output_columns).distinct()


def with_customer_id(contacts: DataFrame) -> DataFrame:
    """Assign surrogate keys C100000, C100001, ... to deduplicated contacts in date order."""
    ranked = with_row_number(contacts, ["contacted_at", "contact_id"], name="_place")
    customer_number = col("_place") + (FIRST_CUSTOMER_NUMBER - 1)
    keyed = ranked.withColumn(
        "customer_id", concat(lit("C"), customer_number.cast("string"))
    )
    return keyed.drop("_place")


def monthly_rates(contacts: DataFrame) -> DataFrame:
    """Compute monthly product rates and compare term-deposit uptake with all prior months."""
    contacts_with_month = contacts.withColumn(
        "month_start", period_start("contacted_at", "month")
    )
    monthly_stats = (
        deduplicate_and_label_contacts(contacts_with_month, "month_start")
        .groupBy("month_start")
        .agg(
            count("*").alias("contacts"),
            *(avg(label).alias(f"{label}_rate") for label in LABELS),
            F.sum("term_deposit").alias("buyers"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per month.
    prior_window = preceding_rows_frame(Window.orderBy("month_start"))
    earlier_rate = F.sum("buyers").over(prior_window) / F.sum("contacts").over(
        prior_window
    )
    return (
        monthly_stats.withColumn("earlier_rate", earlier_rate)
        .withColumn("drift_ratio", try_divide("term_deposit_rate", "earlier_rate"))
        .drop("buyers")
    )


def branch_scorecard(contacts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's uptake, lift, calls per sale, and median balance and call duration.

    Lift is relative to the bank-wide uptake rate.
    """
    deduplicated = deduplicate_and_label_contacts(
        contacts, "branch_id", "campaign", "balance", "duration"
    )
    unpivoted = deduplicated.unpivot(
        ["branch_id", "term_deposit", "campaign"],
        ["balance", "duration"],
        "measure",
        "number",
    )
    frequencies = frequency_table(
        unpivoted,
        "number",
        by=["branch_id", "measure"],
        contacts=count("*"),
        buyers=F.sum("term_deposit"),
        calls=F.sum("campaign"),
    )
    # Both measures cover all of a branch's contacts, so these counts are identical for both.
    count_columns = ("contacts", "buyers", "calls")
    branch_stats = materialize(
        frequencies.groupBy("branch_id", "measure")
        .agg(
            quantile(0.5).alias("median"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .groupBy("branch_id", *count_columns)
        .pivot("measure", ["balance", "duration"])
        .max("median")
    )
    bank_rate = branch_stats.agg(
        try_divide(F.sum("buyers"), F.sum("contacts"))
    ).scalar()
    uptake = try_divide("buyers", "contacts")
    return branches.join(branch_stats, "branch_id", "left").select(
        "branch_id",
        "sales_area",
        or_zero("contacts").alias("contacts"),
        or_zero("buyers").alias("buyers"),
        uptake.alias("uptake_rate"),
        try_divide(uptake, bank_rate).alias("lift"),
        try_divide(or_zero("calls"), "buyers").alias("calls_per_sale"),
        col("balance").alias("median_balance"),
        col("duration").alias("median_duration"),
    )


def monthly_arrivals(contacts: DataFrame) -> DataFrame:
    """Count contacts, buyers and late arrivals per ``month_start``. Expects deduplicated input."""
    is_late = period_start("logged_at", "month") > col("month_start")
    return contacts.groupBy("month_start").agg(
        count("*").alias("contacts"),
        F.sum(purchase_flag()).alias("buyers"),
        count_if(is_late).alias("late_contacts"),
        F.max("logged_at").alias("last_logged_at"),
    )
