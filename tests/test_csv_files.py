"""Test CSV parsing and loading against Python's ``csv`` reader. All values are synthetic, and many are edge cases."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from lendlens.datasets.loading import load_csv

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\n\n",
    " ",
    "\t",
    "\\",
    "#",
    "'",
    "żó",
    "😞",
    "\u2028",
    "NA",
    "\x00",
]


def collect_sorted_cells(files):
    return sorted([cell or "" for cell in row.cells] for row in files.records.collect())


def test_load_csv_infers_lossless_schema_across_files(spark, store, tmp_path):
    (input_dir := tmp_path / "exports").mkdir()
    (input_dir / "a +1%.csv").write_text(
        "id,ref,rate,zip,note,at,day,mixed,Source_File\n"
        f"{2**63 - 1},1,2,007,NA,2024-03-10T02:30:00.000001,2024-02-29,0.5,\n"
    )
    (input_dir / "b.csv").write_text(
        f'at,note,zip,rate,ref,id,mixed\n2024-01-01 01:00:00+02," a\n",12,1e-3,{10**30},-4,{10**17 + 1}\n'
    )
    df = load_csv(spark, str(input_dir), store.root)
    naive_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    utc_timestamp = datetime(2023, 12, 31, 23)
    assert sorted(map(tuple, df.collect())) == [
        (
            -4,
            Decimal(10**30),
            0.001,
            "12",
            " a\n",
            utc_timestamp,
            None,
            str(10**17 + 1),
            None,
            "b.csv",
        ),
        (
            2**63 - 1,
            1,
            2.0,
            "007",
            "NA",
            naive_timestamp,
            date(2024, 2, 29),
            "0.5",
            None,
            "a +1%.csv",
        ),
    ]
    assert sorted(
        map(tuple, store.read("inferred_schema").drop("header").collect())
    ) == sorted(df.dtypes[:-1])
    file_stats = {
        row.source_file: (row.n_records, row.missing_columns)
        for row in store.read("files").collect()
    }
    assert file_stats == {"a +1%.csv": (1, []), "b.csv": (1, ["day", "Source_File"])}
