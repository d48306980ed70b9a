"""Synthetic text for the corpus tests: random syllables, with injected duplicates and edge cases."""

import random
import re

from pyspark.sql import functions as F

from lendlens.runtime import create_small_df

SYLLABLES = ["ka", "lo", "mi", "ren", "su", "té", "vor", "an", "ü", "ing", "the", "os"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two  words",
    "\n\nblank\n\n",
    "no break   İß 😀 a\x00b \x1c",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    def words(self, count):
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4))) for _ in range(count)
        ]

    def prose(self, count):
        return " ".join(self.words(count))

    def lines(self, count):
        return [self.prose(self.randint(3, 9)) + "." for _ in range(count)]

    def edited(self, text, n_edits):
        words = text.split(" ")
        for i in self.sample(range(len(words)), n_edits):
            words[i] = f"x{self.getrandbits(40)}"
        return " ".join(words)


def documents(spark, rows, partitions=4):
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    conflicting_cols = (
        "key row block tie size node chunk ids start features kept dotted.name".split()
    )
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns(
        {
            **dict.fromkeys(conflicting_cols, F.lit("extra")),
            "tags": F.create_map(F.lit(1), F.lit(2)),
        }
    )


def records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    rows = records(df)
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: row for row in rows}


def get_executed_plan(df):
    """Return the final physical plan. Call this after ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
