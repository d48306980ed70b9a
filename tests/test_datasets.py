"""Command-line tests for profiling and studying synthetic CSV files."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from lendlens.sources.store import Store
from tests import brute_force
from tests.support import command, to_pandas

EDGE_CASE_CSV = """Id,Net.Pay,"when, exactly",note,blank,bad
1, 1.0 ,2024-01-01T10:00:00,"żó, ""łć""
x",,1
2,1e0,2024-02-29 23:59:59.123456,7,NULL,0
3,2.5,n/a,20d,nan,0
3,2.5,n/a,20d,nan,0
+4.,NA,,20D, ,yes
"""


def test_profile_handles_edge_case_values(spark, store, tmp_path):
    (tmp_path / "own.csv").write_text(EDGE_CASE_CSV, encoding="utf-8")
    command(
        spark, "profile", tmp_path / "own.csv", "--target", "bad", "--out", store.root
    )
    columns = [
        "inferred_type",
        "n_missing",
        "n_numbers",
        "n_distinct",
        "mean",
        "q1",
        "max_length",
    ]
    assert {
        row.column_name: tuple(row[name] for name in columns)
        for row in store.read("profile").collect()
    } == {
        "Id": ("integer", 0, 5, 4, 2.6, 2, None),
        "Net.Pay": ("decimal", 1, 4, 2, 1.75, 1, None),
        "when, exactly": ("timestamp", 3, 0, 2, None, None, None),
        "note": ("text", 0, 1, 4, 7, 7, 10),
        "blank": ("empty", 5, 0, 0, None, None, None),
        "bad": ("text", 0, 4, 3, 0.25, 0, 3),
    }
    assert tuple(store.read("row_checks").first()) == (5, 1, "Id", False)
    assert tuple(store.read("base_rate").first()) == (4, 0.25)
    assert (
        dict(store.read("inferred_schema").drop("inferred_type").collect())["Net.Pay"]
        == "double"
    )


def test_profile_unions_files_by_header_and_counts_long_ids_exactly(
    spark, store, tmp_path
):
    (input_dir := tmp_path / "exports").mkdir()
    (input_dir / "a.csv").write_text(
        "ref,age,income\n" + "".join(f"{10**18 + i},30,5000\n" for i in range(60))
    )
    (input_dir / "b.csv").write_text(
        "income,age,ref\n" + "".join(f"5e3,55,{10**19 + i}.0\n" for i in range(40))
    )
    command(spark, "profile", input_dir, "--out", store.root)
    profile = to_pandas(store.read("profile")).set_index("column_name")
    assert profile["mean"]["age"] == 40 and profile.n_distinct.to_dict() == {
        "ref": 100,
        "age": 2,
        "income": 1,
    }
    types = dict(store.read("inferred_schema").drop("inferred_type").collect())
    assert types == {"ref": "decimal(38,0)", "age": "bigint", "income": "bigint"}


@pytest.fixture(scope="module")
def loans():
    """Return synthetic loans with several column names that collide with the study's internal columns."""
    rng = np.random.default_rng(3)
    debt = rng.normal(size=900)
    housing = rng.choice(["own", " OWN", "rent", "n/a"], 900)
    defaulted = (debt + (housing == "rent") + rng.logistic(size=900) / 2 > 1).astype(
        float
    )
    loan_ids = [f"L{i}" for i in range(900)]
    columns = {
        "Loan No.": loan_ids,
        "pd": np.where(rng.random(900) < 0.1, np.nan, debt),
    }
    columns |= {
        "features": housing,
        "leak": defaulted,
        "branch": [f"B{code}" for code in rng.integers(300, size=900)],
    }
    columns |= {"fold": rng.random(900)}
    return pd.DataFrame(
        columns | {"label": np.where(np.arange(900) < 50, np.nan, defaulted)}
    )


@pytest.fixture(scope="module")
def studied(spark, loans, tmp_path_factory):
    study_dir = tmp_path_factory.mktemp("study")
    pd.concat([loans, loans[::9]]).to_csv(study_dir / "loans.csv", index=False)
    cli_args = (
        "--key",
        "Loan No.",
        "--target",
        "label",
        "--ignore",
        "leak",
        "--miss-cost",
        5,
    )
    command(spark, "study", study_dir / "loans.csv", *cli_args, "--out", study_dir)
    return Store(spark, str(study_dir))


@pytest.fixture(scope="module")
def decided(studied, loans):
    return (
        to_pandas(studied.read("decisions"))
        .set_index("row_id")
        .loc[loans["Loan No."]]
        .reset_index()
    )


def test_study_fits_only_on_training_split_and_allowed_columns(studied, decided, loans):
    assert (
        len(decided) == len(loans)
        and ((decided.side == "unlabelled") == loans.label.isna()).all()
    )
    for _, splits in decided.side.groupby(loans.label):
        split_sizes = splits.value_counts()[["train", "valid", "test"]]
        assert_allclose(split_sizes, np.array([0.6, 0.2, 0.2]) * len(splits), atol=1)
    audit = to_pandas(studied.read("leakage_audit"))
    assert sorted(audit.query("kept").column_name) == [
        "branch",
        "features",
        "fold",
        "pd",
    ]

    is_train = decided.side == "train"
    levels = loans.features.str.strip().str.lower()
    columns = [
        loans.pd.fillna(loans.pd[is_train].median()),
        loans.pd.isna(),
        loans.fold,
        levels == "own",
        levels == "rent",
    ]
    design = np.column_stack([*columns, pd.get_dummies(loans.branch)])
    z = brute_force.standardised(design, like=design[is_train])
    coefficients = brute_force.fit_logistic_newton(z[is_train], loans.label[is_train])
    assert_allclose(
        decided.pd_logistic, brute_force.probabilities(z, coefficients), atol=1e-5
    )
