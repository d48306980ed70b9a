"""Check that jobs match their reference SQL queries and write their auxiliary outputs."""

import pytest
from tests.support import SQL_QUERIES, assert_same_rows, to_pandas, query


@pytest.fixture(scope="module")
def plans():
    return []


@pytest.fixture(scope="module")
def runs(spark, run_jobs, plans):
    """Run the jobs and record the physical plan of every checkpoint and result, which together cover each job."""

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
            )
        return run_jobs(*SQL_QUERIES)


def test_plans_have_no_cartesian_products_or_row_wise_python_udfs(runs, plans):
    assert len(plans) > len(SQL_QUERIES)
    assert not [
        plan
        for plan in plans
        if "CartesianProduct" in plan or "BatchEvalPython" in plan
    ]


@pytest.fixture(scope="module")
def sample_runs(run_jobs, sample_dir):
    return run_jobs(*SQL_QUERIES, on=sample_dir)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_sql_on_edge_cases(runs, data_dir, name):
    assert len(runs[name])
    assert_same_rows(runs[name], query(SQL_QUERIES[name], data_dir))


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_sql_on_sample_data(sample_runs, sample_dir, name):
    assert_same_rows(sample_runs[name], query(SQL_QUERIES[name], sample_dir))


@pytest.mark.parametrize(
    ("chapter", "name"),
    [
        ("quality_checks", "application_quality_checks"),
        ("default_rate_by_level", "default_rate_by_segment"),
        ("correlations", "correlation_matrix"),
        ("outlier_fences", "iqr_outliers"),
        ("missingness_by_group", "missingness_by_group"),
        ("missingness_evidence", "missingness_evidence"),
        ("imputation_experiment", "mean_imputation_audit"),
    ],
)
def test_report_chapter_matches_standalone_job(runs, chapter, name):
    assert_same_rows(
        runs.report("application_eda_report", chapter)[runs[name].columns], runs[name]
    )


def test_report_includes_target_balance(runs):
    balance = runs.report("application_eda_report", "target_balance")
    assert set(balance.level) == {"0", "1", None}
    assert balance.share.sum() == pytest.approx(1)


def test_split_audit_writes_train_and_test_sets(runs):
    counts = runs["out_of_time_split_audit"].set_index("metric").n
    assert counts["duplicate_rows"] > 0 and counts["unseen_purpose_rows"] > 0
    for split in ("train", "test"):
        assert (
            len(runs.report("out_of_time_split_audit", split))
            == counts[f"{split}_rows"]
        )


def test_saved_encoder_falls_back_to_prior_for_unseen_broker(spark, runs):
    encoder = runs.store("broker_target_encoding").load_model("broker_encoding")
    [row] = encoder.transform(
        spark.sql("SELECT 'newcomer' AS broker, CAST(NULL AS INT) AS fold"), "fold"
    ).collect()
    assert row.n_evidence == 0
    assert row.encoding == pytest.approx(
        sum(encoder.fold_ones) / sum(encoder.fold_rows)
    )


def test_saved_statistics_transform_new_rows(spark, runs):
    transforms = runs.store("fitted_numeric_transforms").load_model("amount_statistics")
    new_df = spark.sql(
        "SELECT 1e9 AS monthly_income_pln, -1e9 AS savings_balance_pln, NULL AS loan_amount_pln"
    )
    transformed = to_pandas(transforms.long(new_df, [])).set_index("feature")
    assert transformed.bin.tolist()[:2] == [9, 0]
    assert transformed.loc["loan_amount_pln"].isna().all()


def test_leak_screen_flags_injected_target_leakage(runs):
    flags = runs["leak_screen"].set_index("feature")
    assert (
        flags.iv.idxmax() == "collections_contact"
        and flags.suspicious["collections_contact"]
    )
    assert not flags.suspicious["age"]


def test_distance_curve_matches_k_distance_percentiles(runs):
    curve = runs.report("neighbour_distance_curve", "curve").sort_values("percentile")
    expected = runs["neighbour_distance_curve"].k_distance.quantile(
        curve.percentile / 100
    )
    assert curve.k_distance.tolist() == pytest.approx(expected.tolist())
