"""Judging applications: by a scorecard, by their precedents, and by the full credit study."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.numeric import total
from lendlens.jobs import job
from lendlens.operators.cluster.neighbours import (
    Metric,
    cosine,
    euclidean,
    gower,
    manhattan,
    nearest_neighbours,
)
from lendlens.operators.core.reshape import union_all
from lendlens.operators.core.sampling import assign_folds
from lendlens.operators.evaluate.fairness import group_rates
from lendlens.operators.evaluate.ranking import auc_by
from lendlens.operators.evaluate.thresholds import cheapest_thresholds, cost_curves
from lendlens.operators.models.base import Examples, score_all
from lendlens.operators.models.scorecard import Scorecard
from lendlens.operators.models.study import (
    AUDIT_SCHEMA,
    CreditPolicy,
    feature_weights,
    final_reports,
    study_learners,
)
from lendlens.operators.models.validation import (
    select_best_model,
    fit_all,
    fold_summary,
    out_of_fold_scores,
)
from lendlens.operators.prepare.scaling import Scaler
from lendlens.plans.applications.inputs import (
    CATEGORICAL_COLUMNS,
    KEY,
    applications,
    in_training_period,
    has_known_outcome,
)
from lendlens.plans.applications.preparation import BINNED_COLUMNS
from lendlens.plans.policy import FOLDS, FALSE_NEGATIVE_COST, TARGET, YOUNG_AGE_CUTOFF
from lendlens.runtime import (
    materialize_deterministic,
    parallel_map,
    create_small_df,
    materialize,
    run_in_parallel,
)
from lendlens.sources.store import Store
from lendlens.sources.tables import APPLICATIONS

# The columns that the study keeps from its models, each with the reason.
EXCLUDED_COLUMNS = {
    KEY: "an identifier",
    "customer_id": "an identifier",
    "applied_at": "defines the split",
    "currency": "constant",
    "broker": "too many levels to encode without the target",
    "collections_contact": "known only after the outcome",
    TARGET: "the target",
}
NUM_NEIGHBOURS = 5
SIMILARITY_FEATURES = ["age", "loan_amount_pln", "credit_utilization", "debt_to_income"]
STUDY_LEARNERS = study_learners(CATEGORICAL_COLUMNS)


@job("application_id bigint, pd double, points double")
def points_scorecard(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an additive scorecard from the settled applications and score every application with it.

    600 points mean odds of 50 repaid loans to one default, and 20 more points double the odds. Writes
    ``points_table`` and saves the model ``scorecard``.
    """
    features = [*BINNED_COLUMNS, *CATEGORICAL_COLUMNS]
    rows = materialize(applications(spark, data_dir, *features, TARGET))
    card = Scorecard.fit(
        Examples(rows.where(has_known_outcome()), KEY, features, TARGET),
        CATEGORICAL_COLUMNS,
    )
    store = Store(spark, out)
    store.write("points_table", card.points_table(spark))
    store.save_model("scorecard", card)
    return card.score(rows)


@job("application_id bigint, neighbour_rank int, neighbour_id bigint, distance double")
def similar_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every application without an outcome its five closest settled precedents by Gower distance."""
    numbers = SIMILARITY_FEATURES
    categories = ["housing", "purpose"]
    rows = materialize(
        applications(spark, data_dir, *numbers, *categories, TARGET).dropna(
            subset=numbers + categories
        )
    )
    metric = gower(rows, numbers, categories)
    return nearest_neighbours(
        rows.where(F.isnull(TARGET)),
        rows.where(has_known_outcome()),
        KEY,
        metric,
        NUM_NEIGHBOURS,
    )


@job(
    "metric string, application_id bigint, neighbour_rank int, neighbour_id bigint, distance double"
)
def precedents_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each open application's five closest settled ones by 'euclidean', 'manhattan' and 'cosine' distance.

    All three use the standardised numbers of ``similar_applications``. Cosine compares the direction in which an
    applicant departs from the average and ignores how far, so an exactly average one has no neighbours under it.
    """
    complete = materialize(
        applications(spark, data_dir, *SIMILARITY_FEATURES, TARGET).dropna(
            subset=SIMILARITY_FEATURES
        )
    )
    scaler = Scaler.fit(complete, SIMILARITY_FEATURES)
    scaled = scaler.transform(complete)
    length = F.sqrt(total(score**2 for score in scaler.scores()))
    directions = scaled.withColumns(
        {name: F.try_divide(name, length) for name in scaler.outputs}
    ).where(length > 0)
    spaces = {euclidean: scaled, manhattan: scaled, cosine: directions}

    def search(metric: Callable[[Sequence[str]], Metric]) -> DataFrame:
        sides = spaces[metric].where(F.isnull(TARGET)), spaces[metric].where(
            has_known_outcome()
        )
        found = nearest_neighbours(*sides, KEY, metric(scaler.outputs), NUM_NEIGHBOURS)
        return found.withColumn("metric", F.lit(metric.__name__))

    return union_all(parallel_map(search, spaces))


def _select_model_and_threshold(training: Examples, store: Store) -> tuple[str, float]:
    """The winning model and its cheapest threshold, both from out-of-fold scores alone."""
    scores = out_of_fold_scores(training, STUDY_LEARNERS, "fold", FOLDS)
    winner = select_best_model(
        store.write(
            "fold_summary",
            fold_summary(auc_by(scores, "pd", TARGET, ["model", "fold"])),
        )
    )
    costs = store.write(
        "cost_curve",
        cost_curves(
            scores.where(F.col("model") == winner), "pd", TARGET, [FALSE_NEGATIVE_COST]
        ),
    )
    return winner, cheapest_thresholds(costs).first()["best_threshold"]


def _evaluate_holdout(decided: DataFrame, policy: CreditPolicy) -> dict[str, DataFrame]:
    """The one look at the later applications whose outcome is known."""
    age_group = F.when(
        F.col("age") < YOUNG_AGE_CUTOFF, f"under_{YOUNG_AGE_CUTOFF}"
    ).otherwise("rest")
    settled = decided.where(has_known_outcome()).withColumn("age_group", age_group)
    by_age = group_rates(
        settled, f"pd_{policy.name}", TARGET, policy.threshold, ["age_group"]
    )
    return {
        **final_reports(settled, TARGET, policy, FALSE_NEGATIVE_COST),
        "test_age_groups": by_age,
    }


@job(
    "application_id bigint, defaulted int, pd_logistic double, pd_boosted double, winner string, threshold double, "
    "declined boolean"
)
def application_credit_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the whole study, from raw applications to audited decisions on those after the training period.

    Logistic regression and boosted trees compete in five-fold cross-validation, with gaps filled and levels
    encoded inside each fold. The winner's threshold is the cheapest on its out-of-fold scores. Later
    applications affect nothing that is fitted or chosen.

    Writes ``leakage_audit``, ``fold_summary``, ``cost_curve``, ``feature_weights``, ``decisions`` and the
    ``test_`` reports on ranking, calibration, cost and age groups, and saves the model ``credit_policy``.
    """
    store = Store(spark, out)
    verdicts = [
        (c, c not in EXCLUDED_COLUMNS, EXCLUDED_COLUMNS.get(c, "known when applying"))
        for c in APPLICATIONS.columns
    ]
    store.write("leakage_audit", create_small_df(spark, verdicts, AUDIT_SCHEMA))

    features = [column for column, kept, _ in verdicts if kept]
    rows = materialize(applications(spark, data_dir, "applied_at", *features, TARGET))
    past = materialize_deterministic(
        rows.where(in_training_period() & has_known_outcome()), KEY
    )
    training = Examples(past, KEY, features, TARGET).with_columns(
        fold=assign_folds(past, KEY, TARGET, len(FOLDS))
    )
    (winner, threshold), models = run_in_parallel(
        lambda: _select_model_and_threshold(training, store),
        lambda: fit_all(training, STUDY_LEARNERS),
    )
    policy = CreditPolicy(winner, models[winner], threshold)
    store.save_model("credit_policy", policy)

    scored = score_all(
        rows.where(~in_training_period()),
        **{f"pd_{name}": model for name, model in models.items()},
    )
    decided = store.write("decisions", policy.verdicts(scored))
    store.write_all(
        feature_weights=feature_weights(spark, **models),
        **_evaluate_holdout(decided, policy),
    )
    return decided
