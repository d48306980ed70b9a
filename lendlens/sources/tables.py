"""Source table schemas and the two cleaning steps that every job needs.

On read, NaN and infinite values are replaced with null and redelivered records are deduplicated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.numeric import finite_or_null


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet file or directory ``<name>.parquet`` whose first column is its primary key."""

    name: str
    types: Mapping[str, str]
    resent: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def delivered(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows, including duplicates, with non-finite values replaced by null."""
        return nullify_non_finite(
            spark.read.schema(self.schema).parquet(self.path(data_dir))
        )

    def read(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read one row per key. Pass ``columns`` to prune the other columns before the deduplication shuffle."""
        df = self.delivered(spark, data_dir)
        if columns:
            df = df.select(self.key, *columns)
        return df.distinct() if self.resent else df

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream, without cleaning or deduplication."""
        # The braces turn the path into a glob, so the file source accepts a single file as well as a directory.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(pattern)


# The six months of card history, newest first.
MONTHS = ("sep", "aug", "jul", "jun", "may", "apr")
PAY_STATUS_COLUMNS = [f"pay_status_{month}" for month in MONTHS]
BILL_COLUMNS = [f"bill_amt_{month}" for month in MONTHS]
PAYMENT_COLUMNS = [f"pay_amt_{month}" for month in MONTHS]
# Card account attributes, in the order of export fields x1 to x23.
CARD_VALUE_COLUMNS = [
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    *PAY_STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
]
FEED_FIELDS = [f"x{position}" for position in range(1, len(CARD_VALUE_COLUMNS) + 1)]

# Products with a boolean column in the holdings table.
PRODUCTS = [
    "checking",
    "savings",
    "debit_card",
    "credit_card",
    "personal_loan",
    "mortgage",
    "home_insurance",
    "car_loan",
    "brokerage",
    "term_deposit",
]

APPLICATIONS = Table(
    "applications",
    {
        "application_id": "bigint",
        "customer_id": "bigint",
        "applied_at": "timestamp_ntz",
        "age": "int",
        "monthly_income_pln": "double",
        "employment_length_years": "double",
        "housing": "string",
        "purpose": "string",
        "region": "string",
        "broker": "string",
        "num_dependents": "int",
        "num_existing_loans": "int",
        "loan_amount_pln": "double",
        "loan_term_months": "int",
        "currency": "string",
        "credit_utilization": "double",
        "debt_to_income": "double",
        "savings_balance_pln": "double",
        "checking_status": "string",
        "months_since_last_delinquency": "double",
        "collections_contact": "int",
        "defaulted": "int",
    },
    resent=True,
)

CARD_ACCOUNTS = Table(
    "card_accounts",
    {
        "account_id": "bigint",
        "limit_bal": "double",
        **dict.fromkeys(
            ["sex", "education", "marriage", "age", *PAY_STATUS_COLUMNS], "int"
        ),
        **dict.fromkeys([*BILL_COLUMNS, *PAYMENT_COLUMNS], "double"),
        "collections_contact": "int",
        "defaulted": "int",
    },
)

CARD_FEED = Table(
    "card_feed",
    {
        "record_id": "bigint",
        "account_id": "bigint",
        "exported_at": "timestamp_ntz",
        **dict.fromkeys([*FEED_FIELDS, "y"], "string"),
    },
    resent=True,
)

CREDIT_DECISIONS = Table(
    "credit_decisions",
    {
        "decision_id": "bigint",
        "customer_id": "bigint",
        "decided_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "channel": "string",
        "sex": "int",
        "age": "int",
        "champion_pd": "double",
        "challenger_pd": "double",
        "defaulted": "int",
    },
    resent=True,
)

CUSTOMER_MONTHS = Table(
    "customer_months",
    {
        "snapshot_id": "bigint",
        "customer_id": "bigint",
        "month_start": "date",
        "known_at": "timestamp_ntz",
        "balance": "double",
        "payment": "double",
        "days_past_due": "int",
        "defaulted": "int",
    },
    resent=True,
)

PRODUCT_HOLDINGS = Table(
    "product_holdings", {"customer_id": "bigint", **dict.fromkeys(PRODUCTS, "boolean")}
)

PRODUCT_EVENTS = Table(
    "product_events",
    {
        "event_id": "bigint",
        "customer_id": "bigint",
        "product": "string",
        "occurred_at": "timestamp_ntz",
        "amount": "double",
    },
    resent=True,
)

CAMPAIGN_CONTACTS = Table(
    "campaign_contacts",
    {
        "contact_id": "bigint",
        "campaign": "string",
        "customer_id": "bigint",
        "assigned_at": "timestamp_ntz",
        "treated": "boolean",
        "responded": "boolean",
    },
    resent=True,
)

DISPUTE_POINTS = Table(
    "dispute_points", {"point_id": "bigint", "x": "double", "y": "double"}
)

COMPLAINTS = Table(
    "complaints",
    {
        "complaint_id": "bigint",
        "customer_id": "bigint",
        "received_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "text": "string",
        "category": "string",
        "desk": "string",
        "desk_confidence": "double",
    },
)

PRODUCT_CATALOG = Table("product_catalog", {"product": "string", "family": "string"})

STOP_WORDS = Table("stop_words", {"word": "string"})
