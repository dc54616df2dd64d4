"""Incremental secret scanning over a ledger of content-addressed blobs, using only built-in Spark SQL functions.

Each file version is keyed by the SHA-256 of its text, and each rule by a hash of its definition. The ledger stores
the findings of each rule version for each blob, so later scans only process new content or run new rules.
"""

import codecs
import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from areapulse.functions.columns import any_of
from areapulse.llm.frames import (
    join_annotations,
    materialize,
    text_or_empty,
    write_table,
)
from areapulse.sinks.tables import StoredTable

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob_id binary, rule_version bigint, spans {_SPANS_TYPE}"


class Rule(NamedTuple):
    """A detection rule: a Java regex whose capture ``group`` is the secret and must end where the match ends.

    Matches are found left to right without overlap. Those whose secret is shorter than ``min_length`` are then dropped.
    ``markers`` is an optional substring prefilter: the regex only runs on texts that contain at least one marker.
    A finding covers only the secret, unless ``whole_match`` is set to include its prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    markers: tuple[str, ...] = ("",)
    whole_match: bool = False

    @property
    def version(self) -> int:
        return int.from_bytes(
            hashlib.sha256(repr(tuple(self)).encode()).digest()[:8], signed=True
        )


# Password assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8, markers=(":", "=")),
    Rule("access", "AKIA[A-Z0-9]{12,}", markers=("AKIA",)),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Other credentials with a published format.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----"
)
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY_PATTERN, markers=("-----BEGIN",)),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}", markers=("_",)),
    Rule(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        markers=(".eyJ",),
    ),
    Rule(
        "url_password",
        r"://[^\s/:@]++:([^\s/@*]++)(?=@)",
        group=1,
        min_length=4,
        markers=("://",),
    ),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """The results of all previous scans, stored in ``ledger_dir``. Each scan's entries are appended atomically."""

    def __init__(self, spark: SparkSession, ledger_dir: str):
        self._table = StoredTable(spark, ledger_dir)

    def entries(self) -> DataFrame:
        """Return the ``spans`` for each scanned ``blob_id`` and ``rule_version``. Secret values are not stored."""
        return (
            self._table.read()
            if self._table.exists()
            else self._table.spark.read.schema(_LEDGER_SCHEMA).parquet()
        )

    def scan(
        self,
        file_versions: DataFrame,
        key_columns: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan the (blob, rule) pairs missing from the ledger, and add ``blob_id`` and ``findings`` to every row.

        ``file_versions`` has a ``text`` per key. ``key_columns`` may be any columns, such as a file name and a commit.
        A finding has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Findings are sorted by start,
        then by rule order. Findings of different kinds may overlap.

        Null text is treated as an empty blob. Rows with identical text share one scan and its findings, even with null
        or duplicate keys. Empty input gives empty output. Other columns are preserved unless overwritten by a new one.
        """
        rules = list(dict.fromkeys(rules))
        text = text_or_empty()
        blob_id = unhex(sha2(text, 256))
        copies = file_versions.select(
            blob_id.alias("blob_id"),
            xxhash64(*key_columns).alias("copy"),
            text.alias("text"),
        )
        pending_blobs = materialize(self._unseen(copies, rules))
        if not pending_blobs.isEmpty():
            new_entries = _scan_blobs(
                copies.join(pending_blobs, ["blob_id", "copy"]), rules
            )
            self._table.append_files(
                lambda output_dir: write_table(new_entries, output_dir),
                StructType.fromDDL(_LEDGER_SCHEMA),
            )

        def build_findings_column(annotation: Column) -> dict[str, Column]:
            return {"findings": coalesce(annotation["findings"], array())}

        with_blob_id = file_versions.withColumn("blob_id", blob_id)
        return join_annotations(
            with_blob_id,
            materialize(self._findings(rules)),
            {"blob_id": col("blob_id")},
            build_findings_column,
        )

    def _unseen(self, copies: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs that still need scanning, each with its pending rules and one copy to read it from."""
        rule_versions = array(*(lit(rule.version) for rule in rules))
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(collect_list("rule_version").alias("seen"))
        )
        blobs = (
            copies.groupBy("blob_id")
            .agg(F.min("copy").alias("copy"))
            .join(scanned, "blob_id", "left")
        )
        pending = coalesce(array_except(rule_versions, "seen"), rule_versions).alias(
            "pending"
        )
        return blobs.select("blob_id", "copy", pending).filter(size("pending") > 0)

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        rule_position = array_position(
            array(*(lit(rule.version) for rule in rules)), col("rule_version")
        ).cast("int")
        kind = element_at(
            array(*(lit(rule.kind) for rule in rules)), col("number")
        ).alias("kind")
        spans = (
            self.entries()
            .select("blob_id", rule_position.alias("number"), inline("spans"))
            .filter("number > 0")
        )
        sortable_finding = struct(
            "start", "number", struct(kind, "start", "end").alias("finding")
        )
        return spans.groupBy("blob_id").agg(
            sort_array(collect_list(sortable_finding))["finding"].alias("findings")
        )


def redact(text: Column, findings: Column, mask: str = "*") -> Column:
    """Replace every character covered by a finding with ``mask``. Null text stays null.

    Positions and lengths are preserved, and the cost is linear regardless of how many findings overlap.
    """
    # UTF-32 is fixed-width, so it can be sliced at any character without a scan. Each slice gets its own BOM.
    encoded = encode(make_valid_utf8(text), "UTF-32").alias("bytes")
    starts = array_append(sort_array(findings["start"]), F.length(text)).alias("starts")
    ends = array_prepend(sort_array(findings["end"]), 0).alias("ends")

    def apply_mask(inputs: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            """Return the unmasked text before the nth start, then the mask for new characters up to the nth end."""
            prev_end = get(inputs["ends"], index)
            end = get(inputs["ends"], index + 1)
            unmasked = substr(
                inputs["bytes"],
                4 * prev_end + 1,
                4 * greatest(start - prev_end, lit(0)),
            )
            masked = repeat(
                lit(mask), coalesce(end - greatest(start, prev_end), lit(0))
            )
            return concat(
                decode(concat(lit(codecs.BOM_UTF32_BE), unmasked), "UTF-32"), masked
            )

        return array_join(transform(inputs["starts"], build_segment), "")

    computed_once = array(struct(encoded, starts, ends))
    return when(size(findings) > 0, transform(computed_once, apply_mask)[0]).otherwise(
        text
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each blob's pending rules and return the ledger entries, without an additional shuffle."""
    keys = ["blob_id", "copy", "rule_version"]
    rule_results = [
        struct(
            lit(rule.version).alias("rule_version"),
            _compute_match_deltas(rule).alias("steps"),
        )
        for rule in rules
    ]
    scanned = (
        blobs.select("blob_id", "copy", inline_outer(array(*rule_results)))
        .filter("steps IS NOT NULL")
        .distinct()
    )
    deltas = scanned.select(*keys, posexplode_outer("steps").alias("number", "step"))
    with_offsets = deltas.withColumn(
        "end", F.sum("step.advance").over(Window.partitionBy(*keys).orderBy("number"))
    )
    start = col("end") - col("step.length")
    span = when(start.isNotNull(), struct(start.alias("start"), "end"))
    return (
        with_offsets.groupBy(*keys)
        .agg(sort_array(collect_list(span)).alias("spans"))
        .drop("copy")
    )


def _compute_match_deltas(rule: Rule) -> Column:
    """Compute each match's end offset relative to the previous one, and its span length if the secret is long enough.

    Spark has no function that returns all match positions, so they are derived by summing match and gap lengths.
    Returns null if the rule is not pending.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def compute_delta(part: Column) -> Column:
        end_delta = F.length(part["gap"]) + F.length(part["match"])
        span_text = part["match" if rule.whole_match else "secret"]
        length = when(F.length(part["secret"]) >= rule.min_length, F.length(span_text))
        return struct(end_delta.alias("advance"), length.alias("length"))

    has_marker = any_of(col("text").contains(marker) for marker in rule.markers)
    deltas = when(
        has_marker & col("text").rlike(rule.pattern), transform(parts, compute_delta)
    ).otherwise(array())
    return when(array_contains("pending", rule.version), deltas)
