"""Queries that run the corpus operators on the tables in an input directory and report per-row counts and digests."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    substring_index,
    transform,
    trim,
    when,
)

from areapulse.files import ClusterPath
from areapulse.llm.decontamination import mark_contamination
from areapulse.llm.frames import text_or_empty
from areapulse.llm.language import identify_languages, learn_profiles
from areapulse.llm.near_duplicates import group_near_duplicates
from areapulse.llm.packing import pack_documents
from areapulse.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobLedger
from areapulse.llm.substrings import remove_duplicate_substrings
from areapulse.llm.token_shards import write_token_shards
from areapulse.llm.tokenizer import Encoder, resolve_tokenizer_path
from areapulse.llm.warc import read_archives, write_archives
from areapulse.session import new_scratch_path
from areapulse.sources.tables import table_path

_MIN_BYTES_PER_TASK = 2 << 20


def read_corpus_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table, repartitioning it across the cores if it is too small for Spark to split."""
    path = table_path(input_dir, name)
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = math.ceil(ClusterPath(spark, path).size() / _MIN_BYTES_PER_TASK)
    if 1 < n_tasks <= 2 * n_cores and len(df.inputFiles()) < min(n_tasks, n_cores):
        return df.repartition(min(n_tasks, n_cores), df.columns[0])
    return df


def build_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    """Build an encoder with the tokenizer and EOS token id used to pack training sequences."""
    return Encoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def token_shard_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each document's position, length and checksum."""
    encoder = Encoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    shards = write_token_shards(
        _read_texts(spark, input_dir), output_dir or new_scratch_path(spark), encoder
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes from each document, and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace(text_or_empty("kept_text"), r"[\x09-\x0D]\s*| \s+", " ")
    )
    deduplicated = remove_duplicate_substrings(_read_texts(spark, input_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, input_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, learn_profiles(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and a digest of the matching item ids."""
    annotated = mark_contamination(
        _read_texts(spark, input_dir), read_corpus_table(spark, input_dir, "benchmark")
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return annotated.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def secret_report(
    spark: SparkSession, input_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the spans of secrets in each document. Reuse the same ``ledger_dir`` to scan incrementally.

    Spans from base rules cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    scanned = BlobLedger(spark, ledger_dir or new_scratch_path(spark)).scan(
        _read_texts(spark, input_dir), rules=rules
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def archive_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read back each page's payload size, digest and record type."""
    archive_dir = output_dir or new_scratch_path(spark)
    write_archives(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    records, corrupt_ranges = read_archives(spark, archive_dir)
    if corrupt_range := corrupt_ranges.first():
        raise OSError(f"an archive was damaged in writing: {corrupt_range}")
    fields = col("fields")
    content_length = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    ).cast("bigint")
    return records.select(
        fields["page-id"].cast("bigint").alias("page_id"),
        when(fields["warc-type"] == "revisit", content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def packing_report(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the training sequences, and a checksum of its token ids."""
    pieces = pack_documents(
        _read_texts(spark, input_dir), build_packing_encoder(spark, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(_read_texts(spark, input_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir).select("doc_id", "text")
