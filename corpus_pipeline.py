"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages but the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areapulse.functions.columns import named
from areapulse.llm.decontamination import mark_contamination
from areapulse.llm.frames import materialize
from areapulse.llm.language import identify_languages, learn_profiles
from areapulse.llm.near_duplicates import group_near_duplicates
from areapulse.llm.packing import pack_documents
from areapulse.llm.queries import build_packing_encoder, read_corpus_table
from areapulse.llm.secret_scan import BlobLedger, redact
from areapulse.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop the documents that match no profile.

    Texts that are null or have no letters are dropped. Labels are optional, and existing labels are left unchanged.
    """
    profiles = learn_profiles(docs)
    return _apply_operator(
        docs, lambda df: identify_languages(df, profiles).filter("accepted")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and deduplicate repeated rows.

    Documents with no words or a null id belong to no group and are kept.
    """
    return _apply_operator(
        docs, lambda df: group_near_duplicates(df, distinct_rows=True).filter("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts never match and are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_operator(
        docs,
        lambda df: mark_contamination(df, benchmark_df).filter(~col("contaminated")),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret with asterisks, preserving all rows, text lengths and null texts."""
    ledger = BlobLedger(spark, new_scratch_path(spark))
    masked_text = redact(col("text"), col("findings"))
    return _apply_operator(
        docs, lambda df: ledger.scan(df).withColumn("text", masked_text)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and return their chunks with token ids and sequence positions. Null text counts as empty."""
    return pack_documents(docs, build_packing_encoder(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, aliasing the other columns so its output cannot overwrite them."""
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    aliases = {name: f"column_{index}" for index, name in enumerate(passthrough_cols)}
    result_df = operator(
        docs.select(
            "doc_id",
            "text",
            *(named(name).alias(alias) for name, alias in aliases.items()),
        )
    )
    return result_df.select(
        *(col(aliases.get(name, name)).alias(name) for name in docs.columns)
    )
