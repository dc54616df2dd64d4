"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010), using only Spark SQL functions.

The probability that two fingerprints match on a given sample equals the generalised Jaccard similarity of their term
weights: the sum of the per-term minimums divided by the sum of the per-term maximums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

from areapulse.functions.columns import evaluate_once
from areapulse.llm.frames import text_or_empty

SAMPLES = 64
SAMPLE_DIGITS = 4

_WORD = r"\S+"
_QUANTILE_BITS = 16
# Missing terms get a weight so small that their sample values exceed this sentinel. Real terms never do.
_MISSING_TERM_SENTINEL = 1e9


def fingerprint_texts(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = SAMPLES
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each full ``text``, using word counts as term weights.

    Text is tokenized on ASCII whitespace. Null and blank texts all get the same fingerprint. Keys may be null or
    duplicated: the output has one row per distinct combination of keys and text. Other columns are ignored, and empty
    input produces empty output.
    """
    key_cols = [f"key_{i}" for i in range(len(keys) + 1)]
    hashes = transform(
        regexp_extract_all(text_or_empty(), lit(_WORD), 0), lambda word: xxhash64(word)
    )
    tokenized_df = docs_df.select(
        *keys, xxhash64(text_or_empty()), sort_array(hashes)
    ).toDF(*key_cols, "words")

    # Sorting makes equal words adjacent, so they can be counted within the row without a shuffle.
    run_ends = array_compact(
        transform(
            "words", lambda word, i: when(~word.eqNullSafe(get("words", i + 1)), i)
        )
    )
    runs_df = tokenized_df.withColumn("ends", run_ends).select(
        "*", posexplode_outer("ends").alias("run", "end")
    )
    term_count = col("end") - coalesce(get("ends", col("run") - 1), lit(-1))
    terms_df = runs_df.select(
        *key_cols, get("words", col("end")).alias("term"), term_count.alias("weight")
    )
    return (
        fingerprint_terms(terms_df, key_cols, num_samples)
        .drop(key_cols[-1])
        .toDF(*keys, "fingerprint")
    )


def fingerprint_terms(
    terms_df: DataFrame, keys: Sequence[str], num_samples: int = SAMPLES
) -> DataFrame:
    """Compute a ``fingerprint`` per ``keys`` group from a ``term`` of any type and a numeric ``weight``, e.g. TF-IDF.

    For each sample, the term's hash is used to draw r and c from Gamma(2, 1) and b from Uniform(0, 1). With
    t = floor(ln(weight) / r + b), the term that minimises ln(c) - r (t - b + 1) is selected. That value depends only
    on the term and t, so it identifies both, and each sample needs just a single ``min`` aggregate.

    Terms must be unique within a group. Terms with a null or non-positive weight are treated as missing.
    """
    quantiles = _gamma_quantiles(terms_df.sparkSession)
    key_cols = [f"key_{i}" for i in range(len(keys))]
    log_weight = coalesce(log("weight"), lit(-2 * _MISSING_TERM_SENTINEL))
    prepared_df = terms_df.select(*keys, xxhash64("term"), log_weight, *quantiles)
    prepared_df = prepared_df.toDF(
        *key_cols, "term", "log_weight", "gammas", "log_gammas"
    )

    def build_sample_min(seed: int) -> Column:
        hash_expr = f"xxhash64({seed}, term)"
        mask = (1 << _QUANTILE_BITS) - 1
        r = f"get(gammas, int({hash_expr} & {mask}))"
        log_c = (
            f"get(log_gammas, int(shiftright({hash_expr}, {_QUANTILE_BITS}) & {mask}))"
        )
        b = f"(shiftrightunsigned({hash_expr}, 32) * {2.0**-32}D)"
        return expr(f"min({log_c} - {r} * (floor(log_weight / {r} + {b}) - {b} + 1D))")

    def hash_to_hex(value: Column) -> Column:
        return substring(
            lpad(F.hex(xxhash64(least(value, lit(_MISSING_TERM_SENTINEL)))), 16, "0"),
            1,
            SAMPLE_DIGITS,
        )

    minima_df = prepared_df.groupBy(*key_cols).agg(
        array(*map(build_sample_min, range(num_samples))).alias("picks")
    )
    # Keep the projection separate from the aggregation, where the lambda would disable whole-stage codegen.
    samples_df = minima_df.withColumn("picks", evaluate_once(col("picks")))
    return samples_df.select(
        *key_cols, lower(array_join(transform("picks", hash_to_hex), ""))
    ).toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two fingerprints match."""
    left, right = left.cast("binary"), right.cast("binary")

    def sample_matches(start: Column) -> Column:
        return substring(left, start, SAMPLE_DIGITS) == substring(
            right, start, SAMPLE_DIGITS
        )

    starts = sequence(lit(1), length(left), lit(SAMPLE_DIGITS))
    return when(
        right.isNotNull(),
        array_size(F.filter(starts, sample_matches)) / array_size(starts),
    )


def _gamma_quantiles(spark: SparkSession) -> list[Column]:
    """Return two lookup arrays: evenly spaced quantiles of Gamma(2, 1) and their logarithms.

    Sampling from these arrays saves three logarithms per sample. The quantiles are computed by inverting the survival
    function (1 + x) exp(-x) with Newton's method.
    """
    num_quantiles = 1 << _QUANTILE_BITS
    grid_df = spark.range(0, num_quantiles, 1, 1).select(
        (-log1p(-(col("id") + 0.5) / num_quantiles)).alias("target")
    )
    target = col("target")
    quantile = aggregate(
        sequence(lit(1), lit(6)),
        target + sqrt(2 * target),
        lambda x, _: x - (x - log1p(x) - target) * (1 + x) / x,
    )
    return [
        grid_df.agg(sort_array(collect_list(value))).scalar()
        for value in (quantile, log(quantile))
    ]
