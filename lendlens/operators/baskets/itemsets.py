"""Build baskets and mine frequent itemsets and sequences. Baskets and itemsets are sorted ``items`` arrays."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import to_fraction
from lendlens.operators.core.reshape import alias_columns
from lendlens.runtime import cached, create_small_df, materialize


def basket_from_flags(columns: Sequence[str]) -> Column:
    """Build a basket from one boolean column per item. Nulls are treated as false."""
    return F.array_compact(
        F.array(*(F.when(F.col(column), column) for column in sorted(columns)))
    )


def build_baskets(
    events: DataFrame, by: Sequence[str | Column], item_col: str
) -> DataFrame:
    """Build one basket per group. Items are deduplicated before the shuffle, so hot keys add no extra cost."""
    return events.groupBy(*by).agg(F.sort_array(F.collect_set(item_col)).alias("items"))


def format_itemset(items: str | Column) -> Column:
    """Format an itemset as a string."""
    return F.array_join(items, " + ")


def _min_support_count(n: int, min_support: float, min_count: int) -> int:
    return max(min_count, math.ceil(to_fraction(min_support) * n))


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets (``items``) with their support counts (``n``), out of ``n_baskets`` total baskets."""

    table: DataFrame
    n_baskets: int

    @classmethod
    def mine(
        cls, baskets: DataFrame, min_support: float, min_count: int = 1
    ) -> "Itemsets":
        """Mine all itemsets, of any size, that meet both thresholds. Empty baskets count towards the total."""
        with cached(materialize(baskets.select("items"))) as items_df:
            n = items_df.count()
            required_count = _min_support_count(n, min_support, min_count)
            if required_count > n:
                return cls(
                    create_small_df(
                        items_df.sparkSession, [], "items array<string>, n bigint"
                    ),
                    n,
                )
            # MLlib computes ceil(minSupport * n); subtracting 0.5 keeps the count exact despite rounding error.
            frequent_df = (
                FPGrowth(minSupport=(required_count - 0.5) / n)
                .fit(items_df)
                .freqItemsets
            )
            return cls(
                materialize(
                    frequent_df.select(
                        *alias_columns(items=F.sort_array("items"), n=F.col("freq"))
                    )
                ),
                n,
            )

    def report(self) -> DataFrame:
        """Return formatted itemsets with ``n_items``, ``n_baskets`` and ``support``, then any extra columns."""
        extra_cols = [
            column for column in self.table.columns if column not in ("items", "n")
        ]
        report_cols = alias_columns(
            itemset=format_itemset("items"),
            n_items=F.size("items"),
            n_baskets=F.col("n"),
        )
        return self.table.select(
            *report_cols, (F.col("n") / self.n_baskets).alias("support"), *extra_cols
        )

    def condensed(self) -> "Itemsets":
        """Add ``is_closed`` (no superset has the same support) and ``is_maximal`` (no superset is frequent).

        Support is anti-monotone, so only supersets with one extra item need to be checked.
        """
        subsets = F.explode(
            F.transform("items", lambda item: F.array_remove("items", item))
        )
        superset_counts = (
            self.table.select(subsets.alias("items"), "n")
            .groupBy("items")
            .agg(F.max("n").alias("larger"))
        )
        flags = {
            "is_closed": ~F.col("larger").eqNullSafe(F.col("n")),
            "is_maximal": F.isnull("larger"),
        }
        return Itemsets(
            self.table.join(superset_counts, "items", "left")
            .withColumns(flags)
            .drop("larger"),
            self.n_baskets,
        )


def mine_adoption_sequences(
    events: DataFrame,
    by: str,
    item_col: str,
    time_col: str,
    min_support: float,
    min_count: int = 1,
) -> DataFrame:
    """Mine frequent first-use sequences of two or more items, returning ``items``, ``n`` and ``support``.

    Sequences may have gaps. Items first used at the same timestamp are unordered relative to each other.
    """
    first_uses = events.groupBy(by, item_col).agg(F.min(time_col).alias("time"))
    baskets = build_baskets(first_uses, [by, "time"], item_col)
    # Each item appears at most once per history, so its length is bounded by the catalogue size.
    history = F.sort_array(F.collect_list(F.struct("time", "items")))["items"]
    with cached(
        materialize(baskets.groupBy(by).agg(history.alias("sequence")).drop(by))
    ) as sequences:
        n, max_length = sequences.agg(F.count("*"), F.max(F.size("sequence"))).first()
        required_count = _min_support_count(n, min_support, min_count)
        if required_count > n:
            return create_small_df(
                events.sparkSession, [], "items array<string>, n bigint, support double"
            )
        miner = PrefixSpan(
            minSupport=(required_count - 0.5) / n, maxPatternLength=max_length
        )
        patterns = miner.findFrequentSequentialPatterns(sequences).withColumn(
            "items", F.flatten("sequence")
        )
        ordered_patterns = patterns.where(
            (F.size("items") == F.size("sequence")) & (F.size("items") >= 2)
        )
        return materialize(
            ordered_patterns.select(
                "items", *alias_columns(n=F.col("freq"), support=F.col("freq") / n)
            )
        )
