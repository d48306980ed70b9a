"""Load a directory of CSV exports into a single typed table without losing data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.datasets.sheet import ISO_ZONE, LONGEST_DECIMAL, is_timestamp
from lendlens.functions.dates import to_utc_ntz
from lendlens.functions.numeric import first_match, parse_number
from lendlens.runtime import create_small_df, run_in_parallel
from lendlens.sources.delimited import CsvFiles, read_csv
from lendlens.sources.store import Store

INTEGER_PATTERN = r"\A-?[0-9]++\z"
# Matches numbers whose padding, plus sign or leading zero may be significant, such as phone numbers and postal codes.
CODE_PATTERN = r"\A[ +]|\A-?0[0-9]| \z"
# Spark types from narrowest to widest, mapped to the kinds of value that each can represent losslessly.
COMPATIBLE_KINDS_BY_TYPE = {
    "bigint": {"short integer", "long integer"},
    LONGEST_DECIMAL: {"short integer", "long integer", "huge integer"},
    "double": {"short integer", "fraction"},
    "date": {"date"},
    "timestamp_ntz": {"timestamp"},
}


def _classify_value(value: Column) -> Column:
    integer_rules = {
        "short integer": F.length(value) <= 15,
        "long integer": value.try_cast("bigint").isNotNull(),
        "huge integer": F.length(value) <= 38,
    }
    non_integer_rules = {
        "fraction": parse_number(value).isNotNull() & ~value.rlike(CODE_PATTERN),
        "date": value.rlike(r"\A\d{4}-\d\d-\d\d\z")
        & value.try_cast("date").isNotNull(),
        "timestamp": is_timestamp(value),
    }
    is_integer = value.rlike(INTEGER_PATTERN) & ~value.rlike(CODE_PATTERN)
    return F.when(is_integer, first_match(integer_rules, "text")).otherwise(
        first_match(non_integer_rules, "text")
    )


def infer_column_types(files: CsvFiles) -> list[str]:
    """Infer the narrowest Spark type that fits each column across all files, in a single scan."""
    values_df = files.records.select(
        F.posexplode("cells").alias("place", "cell")
    ).dropna()
    column_kinds = [set() for _ in files.headers]
    for index, kind in (
        values_df.select("place", _classify_value(F.col("cell"))).distinct().collect()
    ):
        column_kinds[index].add(kind)
    return [
        next(
            (
                name
                for name, allowed in COMPATIBLE_KINDS_BY_TYPE.items()
                if kinds and kinds <= allowed
            ),
            "string",
        )
        for kinds in column_kinds
    ]


def _cast_value(value: Column, spark_type: str) -> Column:
    if spark_type != "timestamp_ntz":
        return value.cast(spark_type)
    return F.when(
        value.rlike(rf"{ISO_ZONE}\z"), to_utc_ntz(value.cast("timestamp"))
    ).otherwise(value.cast(spark_type))


def _deduplicate_column_names(headers: Sequence[str], reserved_name: str) -> list[str]:
    """Append underscores to headers that collide case-insensitively with ``reserved_name`` or an earlier name."""
    names = [reserved_name]
    for name in headers:
        while name.lower() in map(str.lower, names):
            name += "_"
        names.append(name)
    return names[1:]


def load_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the CSV files at ``path`` into one table with a ``source_file`` column. Headers may differ between files.

    Columns are matched by header and cast to a common type. Only empty fields and columns missing from a file become
    null. Integers and text are preserved exactly, so a column remains a string if it contains 'NA', '007' or an
    integer too large for any numeric type. Timestamps with a time zone are converted to UTC.

    Writes the ``table``, its ``inferred_schema`` and a ``files`` report of record counts and missing columns.
    """
    store = Store(spark, out)
    files = read_csv(spark, path)
    types = infer_column_types(files)
    names = _deduplicate_column_names(files.headers, "source_file")
    columns = (
        _cast_value(F.col("cells")[i], spark_type).alias(name)
        for i, (name, spark_type) in enumerate(zip(names, types))
    )
    # Paths are percent-encoded but "+" is literal, so escape it before decoding.
    file_name = F.url_decode(
        F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    schema = "header string, column_name string, spark_type string"
    table_df, _ = run_in_parallel(
        lambda: store.write(
            "table", files.records.select(*columns, file_name.alias("source_file"))
        ),
        lambda: store.write_all(
            inferred_schema=create_small_df(
                spark, zip(files.headers, names, types), schema
            ),
            files=files.report().select(file_name.alias("source_file"), "*"),
        ),
    )
    return table_df
