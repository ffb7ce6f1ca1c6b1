"""Small test tables. All customers are synthetic, and the malformed values are intentional."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from bookvalue.sources.schemas import TABLES, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def _to_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write(path: Path, schema: Schema, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given tables to a data directory; all other tables are written empty."""
    for name, schema in TABLES.items():
        write(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_prediction(customer_id: str, **overrides: object) -> dict:
    """Build a typical scored account, by default predicted not to churn and worth 8,259.55."""
    return {
        "customer_id": customer_id,
        "credit_score": 650,
        "gender": "Female",
        "age": 40,
        "tenure": 5,
        "balance": 100_000.0,
        "products_number": 2,
        "credit_card": 1,
        "active_member": 1,
        "estimated_salary": 100_000.0,
        "churn": 0,
        "age_group": "Adult",
        "tenure_group": "Settled",
        "credit_tier": "Fair",
        "product_segment": "Dual",
        "health_score": 60.0,
        "predicted_value": 0,
        "prediction_confidence": 0.9,
        "prediction_group": "G1",
        "revenue_noise": 1.0,
        "ftp_rate": 0.25,
        "branch_id": 1,
    } | overrides


def make_scored_customer(
    customer_id: str,
    deposit_score: float,
    mortgage_score: float,
    personal_loan_score: float,
    **overrides,
) -> dict:
    """Build a scored customer, by default with a zero balance and eligible for all three products."""
    return {
        "customer_id": customer_id,
        "propensity_term_deposit": deposit_score,
        "propensity_housing_loan": mortgage_score,
        "propensity_personal_loan": personal_loan_score,
        "age": 40,
        "job": "admin.",
        "balance": 0,
        "housing": "no",
        "loan": "no",
        "y": "no",
        "branch_id": 1,
    } | overrides


BRANCHES = [
    {
        "branch_id": 1,
        "branch_name": "Direct",
        "sales_area": "Direct",
        "call_capacity": 45,
    },
    {
        "branch_id": 2,
        "branch_name": "Twin",
        "sales_area": None,
        "call_capacity": 2**31 - 1,
    },
    {"branch_id": 3, "branch_name": "Twin", "sales_area": "North", "call_capacity": 1},
    {"branch_id": 4, "branch_name": None, "sales_area": "North", "call_capacity": -1},
    {
        "branch_id": 5,
        "branch_name": "Closed",
        "sales_area": "South",
        "call_capacity": None,
    },
    {
        "branch_id": 6,
        "branch_name": "Without customers",
        "sales_area": "South",
        "call_capacity": 9,
    },
]

_VIEW_FILTERS = [
    {},
    {"gender": "Female"},
    {"gender": "Female"},
    {"gender": "female "},
    {"credit_tier": "Fair", "active_member": "1"},
    {"product_segment": "", "age_group": "Adult"},
    {"active_member": "01"},
]

CAMPAIGN_HEADER = (
    '"age";"job";"marital";"education";"default";"balance";"housing";"loan";"contact";"day";'
    '"month";"duration";"campaign";"pdays";"previous";"poutcome";"y"'
)
PREDICTION_HEADER = (
    "CUSTOMER_ID,PRODUCT_SEGMENT,CREDIT_SCORE,BALANCE,ESTIMATED_SALARY,PRODUCTS_NUMBER,"
    "ACTIVE_MEMBER,PredictedValue,PredictionConfidencePercentage"
)


def make_campaign_line(age: str = "41", job: str = '"admin."', y: str = '"no"') -> str:
    return f'{age};{job};"single";"primary";"no";-7;"yes";"no";"cellular";5;"may";90;1;-1;0;"";{y}'


def make_file_lines(file_name: str, lines: list[str], first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, start=first)
    ]


# The emoji sorts last by code point, but before the fullwidth letter by UTF-16 code unit.
_ID_PREFIXES = ("K", "K", "mig_", "MIG_", "migx", "k%", "Ü", "Ｚ", "😀", ' a,"b"\n')
_ANSWERS = ("yes", "yes", "no", "no", "no", "no", "no", "NO", "yes ", "unknown", None)
_JOBS = ("management",) * 8 + ("admin.",) * 8 + ("", "unknown", "téc", "téc", None)
_AGES = (0, 17, 18, 30, 31, 40, 45, 55, 60, 61, 120, 121, -(2**31), None)
_BRANCH_IDS = (1, 1, 1, 2, 3, 4, 5, 99, None)
_HOT_KEY_CUSTOMER = 3
_NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)
# Timestamps on UTC week, month or year boundaries.
_PERIOD_BOUNDARIES = tuple(
    map(at, ("2023-07-01", "2024-01-01", "2024-03-04", "2025-01-01"))
)


def _make_customer_id(index: int) -> str:
    return f"{_ID_PREFIXES[index % len(_ID_PREFIXES)]}{index:04d}"


def _edge_case_prediction(rng: random.Random, index: int) -> dict:
    """Generate a prediction with edge-case values. About a third differ only by customer ID."""
    if rng.random() < 1 / 3:
        return make_prediction(_make_customer_id(index))

    def sample_value(typical: object, *edge_cases: object) -> object:
        return typical if rng.random() < 0.85 else rng.choice(edge_cases)

    return make_prediction(
        _make_customer_id(index),
        credit_score=sample_value(
            rng.randint(350, 850), None, 0, 200, 579, 580, 850, 999, -(2**31)
        ),
        gender=rng.choice(("Male", "Male", "Female", "female ", "", "ALL", None)),
        age=rng.choice(_AGES),
        tenure=sample_value(rng.randint(0, 10), None, -1, 11),
        balance=sample_value(
            rng.choice((0.0, rng.uniform(0, 2e5))), -500.0, -0.0, *_NULL_AND_NON_FINITE
        ),
        products_number=sample_value(rng.randint(1, 4), None, 0),
        credit_card=rng.choice((0, 1, 2, None)),
        active_member=sample_value(rng.randint(0, 1), None, 2),
        estimated_salary=sample_value(rng.uniform(0, 2e5), 0.0, *_NULL_AND_NON_FINITE),
        churn=sample_value(rng.randint(0, 1), None, 2),
        age_group=rng.choice(("Adult", "adult", "(missing)", None)),
        tenure_group=rng.choice(("New", "ALL", None)),
        credit_tier=rng.choice(
            ("Fair", "fair", "Élite", "Excellent", "(missing)", None)
        ),
        product_segment=rng.choice(("Dual", "Single, with card", "", "ALL", None)),
        health_score=sample_value(round(rng.uniform(0, 100), 1), *_NULL_AND_NON_FINITE),
        predicted_value=sample_value(rng.randint(0, 1), None, -1, 2),
        prediction_confidence=sample_value(
            rng.random(), 0.0, 0.5, 1.0, 71.0, -0.1, None, math.nan
        ),
        revenue_noise=sample_value(rng.gauss(1, 0.1), 0.0, *_NULL_AND_NON_FINITE),
        ftp_rate=sample_value(rng.uniform(0.2, 0.3), 0.2, 0.3, 0.9, None, math.nan),
        branch_id=rng.choice(_BRANCH_IDS),
    )


def _edge_case_contact(rng: random.Random, index: int) -> dict:
    contacted_at = rng.choice(_PERIOD_BOUNDARIES) + timedelta(
        seconds=rng.choice((-1, 0, 0, 1, 5_000_000))
    )
    return {
        "contact_id": (-1) ** index * index,
        "age": rng.choice(_AGES),
        "job": rng.choice(_JOBS),
        "marital": rng.choice(("single", "married", "Married", None)),
        "education": None,
        "credit_default": rng.choice(_ANSWERS),
        "balance": rng.choice(
            (0, 0, None, -200, rng.randint(1, 9000), rng.randint(1, 9000))
        ),
        "housing": rng.choice(_ANSWERS),
        "loan": rng.choice(_ANSWERS),
        "contact": (
            "video"
            if contacted_at.year == 2025
            else rng.choice(("cellular", "unknown"))
        ),
        "contact_day": rng.randint(1, 31),
        "contact_month": rng.choice(("jan", "may", None)),
        "duration": rng.choice((None, rng.randint(0, 900), 2**31 - 1)),
        "campaign": rng.choice((1, 2, None, 2**31 - 1)),
        "pdays": rng.choice((-1, -1, 999, 30)),
        "previous": 0 if index == 7 else None,
        "poutcome": rng.choice(("unknown", "success", "failure")),
        "y": rng.choice(_ANSWERS),
        "branch_id": rng.choice(_BRANCH_IDS),
        "contacted_at": contacted_at,
        "logged_at": contacted_at + timedelta(days=rng.choice((0, 0, 0, 20))),
    }


def _edge_case_scored_customer(rng: random.Random, index: int) -> dict:
    """Generate a scored customer. About a third have scores at which all three offers can tie."""
    propensities = [
        rng.choice((0.0, 1.0, rng.random(), round(rng.random(), 4))) for _ in range(3)
    ]
    if rng.random() < 1 / 3:
        propensities = (0.5, 0.1, 0.1875)
    overrides = {"contacted_at": None} if index % 17 == 0 else {}
    return make_scored_customer(
        _make_customer_id(index),
        *propensities,
        **_edge_case_contact(rng, index) | overrides,
    )


def _random_update_times(rng: random.Random, update_id: int) -> dict:
    scored_at = at("2025-07-31T23:59:59") + timedelta(seconds=rng.randint(0, 2))
    logged_at = scored_at + timedelta(days=rng.choice((0, 0, 35)))
    return {"update_id": update_id, "scored_at": scored_at, "logged_at": logged_at}


def _pick_skewed_customer(rng: random.Random, num_customers: int) -> int:
    return _HOT_KEY_CUSTOMER if rng.random() < 1 / 3 else rng.randrange(num_customers)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with some duplicated and one making up about a third of the table."""
    rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )
    return rng.sample(rows, len(rows))


def _campaign_lines() -> list[dict]:
    ages = (
        "",
        '""',
        '"7"',
        "+007",
        " 41",
        "4.0",
        "٤١",
        "2147483647",
        "2147483648",
        "-2147483648",
    )
    jobs = ('"a;b"', '"say ""hi"""', " bare ", '""""', 'a"b', '"open', '"a"b', '"a" ')
    lines = [
        CAMPAIGN_HEADER,
        *(make_campaign_line(age=age) for age in ages),
        *(make_campaign_line(job=job) for job in jobs),
        make_campaign_line(job='"' + 'long ""text""; ' * 3000 + '"'),
        *(make_campaign_line(y=y) for y in ("", "yes;", '"yes')),
        *(
            "",
            " ",
            ";" * 16,
            ";" * 15,
            CAMPAIGN_HEADER,
            make_campaign_line(),
            make_campaign_line(),
        ),
    ]
    return make_file_lines("a.csv", lines) + make_file_lines(
        "headless.csv", [make_campaign_line()] * 2
    )


def _prediction_lines() -> list[dict]:
    line = 'K1,"Single, with card",650,1.5E3, 20 ,+2,1,0,.75'
    lines = [
        PREDICTION_HEADER,
        *(line, line, "", line + ",", "K2,Dual", PREDICTION_HEADER),
        ',"",NaN,"1,250.00",12f,Infinity,1e999,0x10,5.',
    ]
    reordered_header = "PredictionConfidence_1," + ",".join(
        reversed(PREDICTION_HEADER.split(","))
    )
    return [
        *make_file_lines("plain.csv", lines),
        *make_file_lines("plain.csv", [line], first=2**31 - 1),
        *make_file_lines(
            "reordered.csv", [reordered_header, "0.6,0.1,1,0,3,10,20,700, Multi ,K3"]
        ),
        *make_file_lines(
            "no_balance.csv", [PREDICTION_HEADER.replace(",BALANCE", ",balance"), line]
        ),
        *make_file_lines("no_header.csv", [line], first=2),
    ]
