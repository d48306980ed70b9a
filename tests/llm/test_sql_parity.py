from operator import itemgetter
from pathlib import Path

import duckdb
import pytest

from lendlens.llm import queries
from tests.llm.corpus import records


@pytest.mark.parametrize(
    "file",
    sorted(Path(queries.__file__).parent.glob("*.sql")),
    ids=lambda file: file.stem,
)
def test_report_matches_reference_sql(spark, sample_dir, file):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        sql_result = conn.sql(file.read_text(encoding="utf-8"))
        expected = [
            dict(zip(sql_result.columns, row, strict=True))
            for row in sql_result.fetchall()
        ]
        sort_key = itemgetter(sql_result.columns[0])
    actual = records(getattr(queries, file.stem)(spark, sample_dir))
    assert sorted(actual, key=sort_key) == [
        pytest.approx(row) for row in sorted(expected, key=sort_key)
    ]
