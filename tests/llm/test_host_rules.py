import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.llm.beta_binomial import fit_beta_prior
from lendlens.llm.host_rules import SIGNALS, evaluate_hosts, apply_quality_rules
from lendlens.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    records,
    words_of,
)


def plain_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(covered),
    )


def create_docs_with_source(spark, rows):
    return create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )


def test_quality_signals_match_reference(spark):
    text_gen = TextGenerator(13)
    repeated = text_gen.prose(15)
    texts = [
        text_gen.prose(19),
        text_gen.prose(20),
        *(f"{repeated} {text_gen.prose(gap)} {repeated}" for gap in (70, 69)),
    ]
    texts += ["a " * 8, "a " * 9, "<b>#1 & 50% | $*</b>\n \n \nx\nx\nx \nx\r"]
    texts += [f"{text_gen.prose(50_000)} {repeated}\n{repeated}"]
    texts += [
        " ".join(text_gen.choices("ab", k=size)) for size in range(5, 90, 4)
    ] + EDGE_CASE_TEXTS
    result = collect_by_doc_id(
        apply_quality_rules(
            documents(spark, enumerate(texts)).withColumn("source", F.lit(None))
        )
    )
    assert [
        tuple(result[i][name] for name in SIGNALS) for i in range(len(texts))
    ] == list(map(plain_signals, texts))
    assert [result[i]["base_failed"] for i in range(4)] == [True, False, False, True]
    assert all(
        row["kept"] != row["base_failed"] and row["host_rate"] is None
        for row in result.values()
    )
    assert result[0]["row"] == result[0]["dotted.name"] == "extra"


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(14)
    doc_counts = np.append(rng.integers(1, 60, 5000), 10**9)
    failures = rng.binomial(doc_counts, np.append(rng.beta(2, 8, 5000), 0.9))
    hosts_df = create_small_df(
        spark,
        zip(doc_counts.tolist(), failures.tolist()),
        "host_docs long, host_failures long",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.12)


def reference_prior(counts):
    """Grid-search the maximum-likelihood (mean, strength) beta prior for a Counter of (documents, failures)."""

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(prior):
        a = prior[0] * prior[1]
        b = (1 - prior[0]) * prior[1]
        return sum(
            n_hosts * (log_beta(a + k, b + n - k) - log_beta(a, b))
            for (n, k), n_hosts in counts.items()
        )

    means = [1 / (1 + math.exp(-step / 50)) for step in range(-150, 0)]
    return max(
        ((mean, 2 * 500 ** (step / 60)) for mean in means for step in range(61)),
        key=log_likelihood,
    )


@pytest.mark.parametrize("seed", range(4))
def test_rejects_always_failing_host_despite_long_tail_of_small_hosts(spark, seed):
    rng = np.random.default_rng(seed)
    doc_counts = np.append(rng.integers(1, 4, 20_000), 10_000)
    failures = np.append(rng.binomial(doc_counts[:-1], 0.15), 10_000)
    hosts_df = create_small_df(
        spark,
        zip(range(len(doc_counts)), doc_counts, failures),
        "host long, n int, k int",
    )
    outcomes_df = hosts_df.select(
        "host",
        F.explode(F.expr("transform(sequence(1, n), at -> at <= k)")).alias("failed"),
    )
    result = evaluate_hosts(outcomes_df, 0.5).toArrow().sort_by("host")
    mean, strength = reference_prior(
        Counter(zip(doc_counts.tolist(), failures.tolist()))
    )
    np.testing.assert_allclose(
        result["host_rate"], (failures + strength * mean) / (doc_counts + strength)
    )
    assert (
        np.flatnonzero(result["host_rejected"]).tolist() == [20_000]
        and result["host_rate"][-1].as_py() > 0.99
    )


def test_host_rejection_requires_sufficient_evidence(spark):
    text_gen = TextGenerator(15)

    def make_host_rows(host, n_good, n_short=0, n_symbol_heavy=0):
        texts = [text_gen.prose(40) for _ in range(n_good)] + ["short"] * n_short
        return [
            (text, host)
            for text in texts
            + [text_gen.prose(40) + "#" * 9 for _ in range(n_symbol_heavy)]
        ]

    rows = (
        make_host_rows("https://WWW.spam.test:8080/a?b", 10, 30)
        + make_host_rows("spam.test", 0, n_symbol_heavy=60)
        + make_host_rows("new.test", 1, 2)
    )
    rows += make_host_rows("giant.test", 500, 50) + make_host_rows(None, 1, 30)
    rows += [row for i in range(60) for row in make_host_rows(f"fair{i}.test", 18, 2)]
    result = records(apply_quality_rules(create_docs_with_source(spark, rows)))
    assert {row["source"] for row in result if row["host_rejected"]} == {
        "https://WWW.spam.test:8080/a?b",
        "spam.test",
    }
    assert all(
        row["kept"] == (not row["base_failed"] and "spam" not in str(row["source"]))
        for row in result
    )
    rates = {row["source"]: row["host_rate"] for row in result}
    assert 0.1 < rates["new.test"] < 0.3 and rates["giant.test"] == pytest.approx(
        50 / 550, abs=0.005
    )


def test_single_host_uses_observed_rate_and_passes_at_threshold(spark):
    docs = create_docs_with_source(
        spark, [(TextGenerator(16).prose(30), "a"), (None, "a")]
    )
    result = records(apply_quality_rules(docs.union(docs)))
    assert (
        sorted((row["kept"], row["host_rate"]) for row in result)
        == [(False, 0.5)] * 2 + [(True, 0.5)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_docs_with_source(spark, [])).collect() == []
