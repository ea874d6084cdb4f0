"""Small test corpora and DataFrame helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key copy use words size score clauses fingerprint block offset start part place group seeds host".split()


def generate_random_text(seed: int, num_words: int) -> str:
    """Generate random words from a seed. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 8)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null and duplicate ids, duplicate rows, and null, empty, blank, non-ASCII and long texts."""
    return [
        (-5, generate_random_text(1, 60)),
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "Äpfel ÄPFEL\N{NO-BREAK SPACE}漢字 😀 Zwei\x00Wörter"),
        (5, generate_random_text(2, 40)),
        (5, generate_random_text(2, 40)),
        (6, generate_random_text(3, 40)),
        (6, generate_random_text(4, 40)),
        (None, generate_random_text(5, 40)),
        (None, None),
        (7, generate_random_text(6, 90_000)),
        (2**62, generate_random_text(1, 60)),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions and extra columns that expose column name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
