"""Schemas of the tables that jobs read, as ``{column name: Spark SQL type}``."""

from bookvalue.assumptions import PRODUCTS

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def subset(schema: Schema, *columns: str) -> Schema:
    return {name: schema[name] for name in columns}


ACCOUNTS = {
    "customer_id": "string",
    "credit_score": "int",
    "gender": "string",
    "age": "int",
    "tenure": "int",
    "balance": "double",
    "products_number": "int",
    "credit_card": "int",
    "active_member": "int",
    "estimated_salary": "double",
    "churn": "int",
}

SEGMENT_LABELS = {
    "age_group": "string",
    "tenure_group": "string",
    "credit_tier": "string",
    "product_segment": "string",
}

SCORED_ACCOUNTS = {
    **ACCOUNTS,
    **SEGMENT_LABELS,
    "health_score": "double",
    "predicted_value": "int",
    "prediction_confidence": "double",
}

PREDICTIONS = {
    **SCORED_ACCOUNTS,
    "prediction_group": "string",
    "revenue_noise": "double",
    "ftp_rate": "double",
    "branch_id": "bigint",
}

VALUATION_INPUT = subset(
    PREDICTIONS,
    "customer_id",
    "credit_score",
    "balance",
    "products_number",
    "active_member",
    "estimated_salary",
    "predicted_value",
    "prediction_confidence",
    "revenue_noise",
    "ftp_rate",
)

PREDICTION_UPDATES = {
    "update_id": "bigint",
    **PREDICTIONS,
    "is_closed": "boolean",
    "scored_at": "timestamp",
    "logged_at": "timestamp",
}

ECONOMICS = {
    "base_revenue": "double",
    "ftp_cost": "double",
    "allocated_cost": "double",
    "pd_risk": "double",
}

LIFETIME_VALUE = {
    "survival_probability": "double",
    "churn_probability": "double",
    "risk_adjusted_margin": "double",
    "risk_adjusted_clv": "double",
}

BOOK = {**SCORED_ACCOUNTS, **ECONOMICS, **LIFETIME_VALUE}

# Column order matches the field order of the raw marketing files.
CAMPAIGN_FIELDS = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "balance": "int",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "contact_day": "int",
    "contact_month": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
    "y": "string",
}

CONTACTS = {
    "contact_id": "bigint",
    **CAMPAIGN_FIELDS,
    "branch_id": "bigint",
    "contacted_at": "timestamp",
    "logged_at": "timestamp",
}

PROPENSITIES = {product.propensity: "double" for product in PRODUCTS}

SCORED_CUSTOMERS = {
    "customer_id": "string",
    **PROPENSITIES,
    **subset(
        CONTACTS,
        "age",
        "job",
        "marital",
        "education",
        "balance",
        "housing",
        "loan",
        "y",
    ),
}

PROPENSITY_SCORES = {
    **SCORED_CUSTOMERS,
    **subset(CONTACTS, "branch_id", "contacted_at"),
}

PROPENSITY_UPDATES = {
    "update_id": "bigint",
    "customer_id": "string",
    "product": "string",
    "propensity": "double",
    "scored_at": "timestamp",
    "logged_at": "timestamp",
}

BEST_OFFER = {
    "next_best_offer": "string",
    "nbo_expected_value": "double",
    "opportunity_value": "double",
}

RECOMMENDATIONS = {
    **subset(SCORED_CUSTOMERS, "customer_id", "age", "job", "balance", *PROPENSITIES),
    **{f"value_{product.key}": "double" for product in PRODUCTS},
    **{f"ev_{product.key}": "double" for product in PRODUCTS},
    **BEST_OFFER,
    "opportunity_rank": "bigint",
}

GAINS = {
    "product": "string",
    "decile": "int",
    "pct_customers": "int",
    "customers": "bigint",
    "positives": "bigint",
    "cum_capture_pct": "double",
    "decile_response_rate": "double",
    "lift": "double",
}

FILE_LINES = {"file_name": "string", "line_no": "int", "raw_line": "string"}

LEDGER = {
    "entry_id": "bigint",
    "customer_id": "string",
    "predicted_value": "string",
    "prediction_confidence": "string",
    "survival_override": "string",
    "booked_revenue": "string",
    "booked_ftp": "string",
    "booked_service_cost": "string",
    "rated_pd": "string",
    "margin_override": "string",
}

BRANCHES = {
    "branch_id": "bigint",
    "branch_name": "string",
    "sales_area": "string",
    "call_capacity": "int",
}

VIEWS = {
    "view_id": "bigint",
    "gender": "string",
    **SEGMENT_LABELS,
    "active_member": "string",
}

# Schemas of the standard tables in a data directory, keyed by table name.
TABLES = {
    "branches": BRANCHES,
    "campaign_contacts": CONTACTS,
    "campaign_lines": FILE_LINES,
    "churn_accounts": ACCOUNTS,
    "churn_predictions": PREDICTIONS,
    "finance_ledger": LEDGER,
    "portfolio_views": VIEWS,
    "prediction_lines": FILE_LINES,
    "prediction_updates": PREDICTION_UPDATES,
    "propensity_scores": PROPENSITY_SCORES,
    "propensity_updates": PROPENSITY_UPDATES,
}
