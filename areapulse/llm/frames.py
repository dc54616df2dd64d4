"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from areapulse.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table and clean up its shuffle files immediately, since they can be as large as the corpus."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path, compression="zstd")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it survives executor loss and has accurate size statistics."""
    path = new_scratch_path(df.sparkSession)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` for a result that will be joined back on a potentially skewed key.

    Spark splits skewed join partitions only if it shuffles both sides for that join. Returning the key as an
    aggregate hides this side's existing partitioning from the optimizer, which forces the shuffle.
    """
    return (
        df.groupBy(col(key).alias("_key"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_key")
    )


def row_keys() -> dict[str, Column]:
    """Return the composite key (id and text hash) that identifies documents even with null or duplicate ids."""
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "text_key": xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select each document's ``row_keys`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        *(key.alias(name) for name, key in row_keys().items()),
        text_or_empty().alias("text"),
    )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def join_annotations(
    df: DataFrame,
    annotations_df: DataFrame,
    on: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
    deduplicate: bool = False,
) -> DataFrame:
    """Left-join annotations and derive new columns from them, avoiding name collisions in the join.

    ``on`` maps the join keys of ``annotations_df`` to expressions over ``df``; the join is null-safe. ``build_columns``
    receives the annotation as a struct, null for unmatched rows. New columns overwrite those of the same name.
    """
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "note")
    keyed_df = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in on.items()))
    )
    lookup_df = annotations_df.select(
        F.struct(*on).alias(key_col),
        F.struct(*annotations_df.drop(*on).columns).alias(struct_col),
    )
    if deduplicate:
        keyed_df = keyed_df.dropDuplicates([key_col])
    return (
        keyed_df.join(lookup_df, key_col, "left")
        .withColumns(build_columns(col(struct_col)))
        .drop(key_col, struct_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(df, "record")
    nested_df = df.withColumn(temp_col, struct)
    return nested_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only a thread that found it disabled disables it again on exit."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
