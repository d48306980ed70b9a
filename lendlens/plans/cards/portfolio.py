"""Ingestion of card system exports into the stored portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.numeric import all_not_null, first_match
from lendlens.jobs import job
from lendlens.operators.core.ordering import first_per_group
from lendlens.operators.explore.checks import (
    build_check_report,
    count_rule_violations,
    count_duplicates,
)
from lendlens.plans.cards.features import KEY
from lendlens.plans.policy import TARGET
from lendlens.runtime import get_cache_dir, run_in_parallel
from lendlens.sources import files
from lendlens.sources.card_feed import parse_feed_records
from lendlens.sources.store import Store
from lendlens.sources.tables import CARD_ACCOUNTS, CARD_FEED, CARD_VALUE_COLUMNS

VALUES_SCHEMA = (
    ", ".join(f"{column} double" for column in CARD_VALUE_COLUMNS) + f", {TARGET} int"
)
RECORDS_SCHEMA = f"record_id bigint, account_id bigint, {VALUES_SCHEMA}"


@job(RECORDS_SCHEMA)
def card_portfolio_load(
    spark: SparkSession, data_dir: str, cache_root: str | None = None
) -> DataFrame:
    """Parse the raw card export into one typed row per record and serve it from a CSV cache.

    Values that are not plain finite decimals become null. The cache key is a fingerprint of the export's file
    listing, so the export is not read again until it changes. A partially written cache is ignored and
    rebuilt. The cache persists across runs in ``cache_root``, which defaults to ``get_cache_dir(spark)``.
    """
    cache = Store(spark, cache_root or get_cache_dir(spark), table_format="csv")
    cache_key = f"card_records_{files.fingerprint(spark, CARD_FEED.path(data_dir))}"
    if not cache.has(cache_key):
        records_df = parse_feed_records(CARD_FEED.read(spark, data_dir))
        cache.write(
            cache_key, records_df.select("record_id", KEY, *CARD_VALUE_COLUMNS, TARGET)
        )
    return cache.read(cache_key, RECORDS_SCHEMA)


def build_initial_portfolio(accounts_df: DataFrame) -> DataFrame:
    """Convert the accounts table to the portfolio schema, with no exports applied."""
    return accounts_df.select(
        KEY,
        F.lit("kept").alias("origin"),
        F.lit(None).cast("bigint").alias("record_id"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        *(F.col(column).cast("double") for column in CARD_VALUE_COLUMNS),
        TARGET,
    )


def upsert(portfolio_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Upsert each account's latest parsed record into the portfolio, replacing the entire row on a match.

    Each stored row tracks its source record and is only overwritten by a newer one. The upsert is
    therefore idempotent, and exports can be applied in any order and in any batches.
    """
    value_columns = [
        column
        for column in portfolio_df.columns
        if column not in (KEY, "origin", "exported_at", "record_id")
    ]
    versioned_row = F.struct("exported_at", "record_id", *value_columns)
    latest_df = first_per_group(
        records_df.dropna(subset=[KEY]),
        [KEY],
        [F.desc("exported_at"), F.desc("record_id")],
    )
    existing_df = portfolio_df.select(KEY, "origin", versioned_row.alias("stored"))
    joined_df = existing_df.join(
        latest_df.select(KEY, versioned_row.alias("sent")), KEY, "full"
    )
    change_conditions = {
        "inserted": F.isnull("stored"),
        "updated": F.isnotnull("sent") & (F.col("origin") == "kept"),
    }
    origin = first_match(change_conditions, otherwise=F.col("origin")).alias("origin")
    return joined_df.select(
        KEY, origin, F.greatest("stored", "sent").alias("winner")
    ).select(KEY, "origin", "winner.*")


def _run_refresh_checks(portfolio_df: DataFrame) -> DataFrame:
    violation_conditions = {
        "missing_key": F.isnull(KEY),
        "age_range": ~F.col("age").between(18, 100),
        "limit_not_positive": F.col("limit_bal") <= 0,
        "missing_values": ~all_not_null(CARD_VALUE_COLUMNS),
        "missing_outcome": F.isnull(TARGET),
    }
    duplicate_count, violation_counts = run_in_parallel(
        lambda: count_duplicates(portfolio_df, [KEY]),
        lambda: count_rule_violations(portfolio_df, violation_conditions),
    )
    return build_check_report(
        portfolio_df.sparkSession,
        {"repeated_accounts": duplicate_count, **violation_counts},
    )


@job(f"account_id bigint, origin string, record_id bigint, {VALUES_SCHEMA}")
def card_refresh_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the card exports into the stored portfolio, keeping the latest values for each account.

    The first run in ``out`` starts from the accounts table; later runs start from the last committed
    ``portfolio``. Also writes ``records_without_account`` and the ``refresh_checks`` for the new portfolio.
    """
    store = Store(spark, out)
    if store.has("portfolio"):
        existing_df = store.read("portfolio")
    else:
        existing_df = build_initial_portfolio(CARD_ACCOUNTS.read(spark, data_dir))
    records_df = parse_feed_records(CARD_FEED.delivered(spark, data_dir))
    portfolio_df, _ = run_in_parallel(
        lambda: store.write("portfolio", upsert(existing_df, records_df)),
        lambda: store.write(
            "records_without_account", records_df.where(F.isnull(KEY)).distinct()
        ),
    )
    store.write("refresh_checks", _run_refresh_checks(portfolio_df))
    return portfolio_df
