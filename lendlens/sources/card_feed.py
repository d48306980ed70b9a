"""Column renaming and type casting for the card system's text export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import parse_number
from lendlens.functions.text import binary_label
from lendlens.sources.tables import CARD_VALUE_COLUMNS, FEED_FIELDS


def cast_numeric_fields(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Cast string fields to numbers and rename them. Unparseable values become null; no rows are dropped."""
    parsed_cols = {
        name: parse_number(F.col(field)) for field, name in column_mapping.items()
    }
    return df.withColumns(parsed_cols).drop(
        *(field for field in column_mapping if field not in parsed_cols)
    )


def parse_feed_records(feed_df: DataFrame) -> DataFrame:
    """Parse batch or streaming export records into the portfolio's columns, with a 0/1 ``defaulted`` label."""
    label = binary_label("y", positive=("1", "bad"), negative=("0", "good"))
    return (
        cast_numeric_fields(feed_df, dict(zip(FEED_FIELDS, CARD_VALUE_COLUMNS)))
        .withColumn("defaulted", label)
        .drop("y")
    )
