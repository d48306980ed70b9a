"""Column profiling and row-level data quality checks for CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.datasets.sheet import Sheet
from lendlens.functions.aggregates import share
from lendlens.functions.numeric import parse_number, translate
from lendlens.operators.core.reshape import alias_columns
from lendlens.operators.explore.checks import count_duplicates
from lendlens.operators.explore.profile import describe
from lendlens.runtime import create_small_df, materialize, run_in_parallel
from lendlens.sources.store import Store

STATISTICS = ["mean", "sd", "minimum", "q1", "median", "q3", "maximum"]
CHECKS_SCHEMA = "n_rows bigint, repeated_rows bigint, first_column string, first_column_unique boolean"


def _compute_row_checks(sheet: Sheet) -> DataFrame:
    df = sheet.cells
    first_col = sheet.cells.columns[0]
    n_rows, n_duplicate_rows, n_duplicate_keys = run_in_parallel(
        df.count,
        lambda: count_duplicates(df, df.columns),
        lambda: count_duplicates(df, [first_col]),
    )
    return create_small_df(
        df.sparkSession,
        [(n_rows, n_duplicate_rows, sheet.headers[first_col], not n_duplicate_keys)],
        CHECKS_SCHEMA,
    )


def profile_csv(
    spark: SparkSession, path: str, target: str | None = None, out: str | None = None
) -> DataFrame:
    """Infer the type of every column in the CSV files at ``path`` and profile it.

    Statistics cover all numeric values, including those in text columns. Distinct counts compare exact numbers in
    numeric columns and raw strings elsewhere. Writes the ``profile``, the ``inferred_schema``, a ``files`` report,
    ``row_checks`` for duplicates and, if a 0/1 ``target`` is given, its ``base_rate``.
    """
    store = Store(spark, out)
    sheet = Sheet.read(spark, path)
    numeric_df = sheet.cells.select(
        *(parse_number(F.col(name)).alias(name) for name in sheet.headers)
    )
    types_df, stats_df, checks_df = run_in_parallel(
        lambda: materialize(sheet.types()),
        lambda: materialize(
            describe(materialize(numeric_df), list(sheet.headers)).drop("n_distinct")
        ),
        lambda: _compute_row_checks(sheet),
    )
    header = translate(F.col("column_name"), sheet.headers).alias("column_name")
    report_df = types_df.join(stats_df, "column_name").select(
        header,
        *("inferred_type", "n_rows", "n_missing"),
        F.col("n_present").alias("n_numbers"),
        "n_distinct",
        *STATISTICS,
        F.when(F.col("inferred_type") == "text", F.col("max_length")).alias(
            "max_length"
        ),
    )
    profile_df = store.write("profile", report_df)
    schema_df = types_df.select(header, "inferred_type", "spark_type")
    store.write_all(
        inferred_schema=schema_df, row_checks=checks_df, files=sheet.files.report()
    )
    if target:
        label = F.col(sheet.column(target))
        agg_exprs = alias_columns(
            n_labelled=F.count_if(label.isin(0, 1)),
            base_rate=share(label == 1, label.isin(0, 1)),
        )
        store.write("base_rate", numeric_df.agg(*agg_exprs))
    return profile_df
