"""Helpers for running jobs and comparing tables."""

import inspect
from concurrent.futures import Future
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

import lendlens
from lendlens import cli
from lendlens.jobs import get_job_registry
from lendlens.runtime import parallel_map
from lendlens.sources.store import Store
from lendlens.sources.tables import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
JOBS = get_job_registry()
SQL_QUERIES = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(lendlens.__file__).parent.rglob("*.sql"))
    if path.stem in JOBS
}


def query(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB SQL query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def command(spark, *args) -> None:
    """Run the CLI using the given Spark session."""
    with patch.object(cli, "build_session", lambda: spark):
        cli.main(list(map(str, args)))


@contextmanager
def settings(spark, changes: dict):
    """Temporarily set Spark config options. They are unset on exit, so use only for options left at their defaults."""
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changes:
            spark.conf.unset(name)


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-8
) -> None:
    """Assert that columns and rows are equal, ignoring row order and comparing floats within ``tolerance``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_columns = [
        column for column in actual.columns if actual[column].dtype.kind == "f"
    ]
    sort_columns = [
        column for column in actual.columns if column not in float_columns
    ] + float_columns
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance / 100
    )


def write_table(
    folder: Path, table: Table, rows: list[dict] | pa.Table, part: str = "part"
) -> str:
    """Write a Parquet part file to a table under ``folder``, filling fields missing from dict rows with nulls."""
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows,
            pa.schema(
                {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
            ),
        )
    path = Path(table.path(str(folder)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path / f"{part}.parquet")
    return str(folder)


class ParallelJobRunner:
    """Run jobs concurrently on one data directory. A job's exception is raised when its result is accessed."""

    def __init__(self, spark, names, data_dir: str, out: Path):
        self._spark, self._out = spark, out
        self._results = dict(
            zip(names, parallel_map(lambda name: self._run(name, data_dir), names))
        )

    def _run(self, name: str, data_dir: str) -> Future:
        future, job = Future(), JOBS[name]
        output_params = {"out", "cache_root"} & set(inspect.signature(job).parameters)
        output_kwargs = dict.fromkeys(output_params, self.store(name).root)
        try:
            future.set_result(to_pandas(job(self._spark, data_dir, **output_kwargs)))
        except Exception as error:
            future.set_exception(error)
        return future

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self._results[name].result()

    def store(self, name: str) -> Store:
        return Store(self._spark, str(self._out / name))

    def report(self, name: str, table: str) -> pd.DataFrame:
        self._results[name].result()
        return to_pandas(self.store(name).read(table))
