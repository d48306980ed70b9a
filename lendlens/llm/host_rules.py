"""Document quality rules, and host-level filtering based on each host's failure rate.

Implemented with native DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.beta_binomial import fit_beta_prior
from lendlens.llm.columns import WORD_PATTERN, let, sequence_from_one, unpack_struct
from lendlens.operators.core.joins import lookup
from lendlens.runtime import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Characters that are typical of markup and spam.
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document that is too short or too repetitive is rejected outright.

    Excess symbols and duplicate lines are weaker signals, and count only towards the host's failure rate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def fails_alone(self, signals: Column) -> Column:
        too_repetitive = (
            100 * signals.n_repeat_words > self.max_repeat_percent * signals.n_words
        )
        return (signals.n_words < self.min_words) | too_repetitive

    def fails_any(self, signals: Column) -> Column:
        too_many_symbols = (
            100 * signals.n_symbols > self.max_symbols_per_100_words * signals.n_words
        )
        too_many_dup_lines = (
            100 * signals.n_dup_lines > self.max_dup_line_percent * signals.n_lines
        )
        return self.fails_alone(signals) | too_many_symbols | too_many_dup_lines


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check skips the exact comparison for most texts."""
    starts = sequence_from_one(F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, i - 1).words) | (
                ngram.words == F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    has_duplicate_hash = (
        let(
            F.transform(starts, lambda start: F.xxhash64(get_ngram(start))),
            _count_duplicates,
        )
        > 0
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return F.when(
        has_duplicate_hash,
        let(let(F.sort_array(ngrams), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def compute_rule_signals(text: Column) -> Column:
    """Return a struct of the ``SIGNALS`` and ``n_lines`` for the full text. All fields are 0 for null text.

    Only lines containing a word are counted. ``n_dup_lines`` counts lines that duplicate an earlier line.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_signals(words, lines)),
    )


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, the posterior mean ``host_rate`` and ``host_rejected``."""
    counts = F.count("*").alias("host_docs"), F.count_if("failed").alias(
        "host_failures"
    )
    hosts = materialize(outcomes.dropna(subset="host").groupBy("host").agg(*counts))
    prior_mean, prior_strength = fit_beta_prior(hosts)
    posterior_mean = (F.col("host_failures") + prior_strength * prior_mean) / (
        F.col("host_docs") + prior_strength
    )
    return hosts.withColumns(
        {
            "host_rate": posterior_mean,
            "host_rejected": posterior_mean > max_failure_rate,
        }
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply the rules to every document, and also reject documents from hosts with a high failure rate.

    Returns the ``carry`` columns, the ``SIGNALS``, ``base_failed``, ``host_rate``, ``host_rejected`` and ``kept``;
    these replace input columns of the same name. The ``host`` column holds host names or URLs, which are normalised
    to the lowercase domain without ``www.``. Counts use map-side aggregation, and host results are joined back with
    a size-checked broadcast or a salted join, so skewed hosts are handled.

    Every row is evaluated and counted, including duplicates. Null and empty texts fail as too short. A row without a
    host is evaluated on its text only and has a null ``host_rate``. A rate equal to the threshold passes. Very long
    texts are processed in full within a single task. Empty input returns no rows.
    """
    address = F.lower(F.trim(F.col(host).cast("string")))
    domain = F.regexp_extract(
        address, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
    )
    signals_df = materialize(
        docs.select(
            F.struct(*carry).alias("row"),
            F.nullif(domain, F.lit("")).alias("host"),
            compute_rule_signals(F.col("text")).alias("signals"),
        )
    )
    signals = F.col("signals")
    outcomes = signals_df.select("host", rules.fails_any(signals).alias("failed"))
    is_host_rejected = F.coalesce("host_rejected", F.lit(False))
    return unpack_struct(
        lookup(
            signals_df, evaluate_hosts(outcomes, rules.max_host_failure_rate), ["host"]
        ),
        "row",
        **{name: signals[name] for name in SIGNALS},
        base_failed=rules.fails_alone(signals),
        host_rate=F.col("host_rate"),
        host_rejected=is_host_rejected,
        kept=~rules.fails_alone(signals) & ~is_host_rejected,
    )
