"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from areapulse.session import create_small_df

Doc = tuple[int | None, str | None]

# Column names likely to collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "_key",
    "_NOTE",
    "_record",
    "text_key",
    "key",
    "size",
    "start",
    "words",
    "root",
    "count",
    "copy",
    "a.b",
]


def words(seed: object, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(repr(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_text(seed: object, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(seed, count, vocabulary))


def make_edge_case_docs(long_words: int = 60_000) -> list[Doc]:
    """Return documents with null, empty and very long texts, unusual characters, and null, duplicate and extreme IDs."""
    duplicate_text = make_text("twice", 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (
            9005,
            "İstanbul ΟΔΟΣ e\u0301 \U0001f600 a\u00a0b \u2003 中文 nul\x00byte it's  \n\n  <|endoftext|> ß×÷. ",
        ),
        (9006, make_text("long", long_words)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, make_text("one version", 60)),
        (9008, make_text("another version", 60)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), make_text("extreme", 55)),
        (2**63 - 1, make_text("extreme", 55)),
    ]


def make_docs_df(
    spark: SparkSession, docs: Sequence[Doc], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of documents, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, docs, "doc_id bigint, text string").repartition(
            partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [tuple(CONFLICTING_COLUMNS)]


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting nested lists to hashable tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
