"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot collide with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def document_key() -> Column:
    """Build a non-null key that sorts documents by id, nulls last, and breaks ties by a hash of the text."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("tie"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst would otherwise inline it into the lambdas of ``body`` and recompute it for every element.
    """
    return F.transform(F.array(value), body)[0]


def sequence_from_one(last: Column) -> Column:
    """Return the integers from 1 to ``last``, or an empty array if ``last`` is less than 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
        F.array().cast("array<int>")
    )


def unpack_struct(df: DataFrame, row: str, **extra_columns: Column) -> DataFrame:
    """Select the fields of the struct ``row`` followed by ``extra_columns``, which replace fields of the same name."""
    passthrough_fields = [
        name
        for name in df.schema[row].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col(row)[name].alias(name) for name in passthrough_fields),
        *(value.alias(name) for name, value in extra_columns.items())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
