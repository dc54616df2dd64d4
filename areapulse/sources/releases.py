"""Quarterly coded series (labour force and building consents), from raw tables or from release archives."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, trunc, when

from areapulse.functions.columns import evaluate_once
from areapulse.functions.dates import parse_year_month, quarter_label
from areapulse.functions.numbers import to_number
from areapulse.sources.archives import read_zip_member
from areapulse.sources.links import RELEASE_LINKS
from areapulse.sources.tables import read_table

CODED_SERIES_KEYS = ("economy_id", "series_reference")
SERIES_QUARTER_KEYS = (*CODED_SERIES_KEYS, "quarter")
INVALID_PERIOD = "invalid period"


@dataclass(frozen=True)
class ReleaseSpec:
    """Specification for a kind of release archive: its name, the member to read, and its encoding and label columns."""

    name: str
    member: str
    encoding: str
    labels: Mapping[str, str | re.Pattern]


# Member names, encodings and CSV headers as the statistics office publishes them.
COMMON_HEADERS = {
    "series_reference": "Series_reference",
    "period_text": "Period",
    "data_value": "Data_value",
}
LABOUR_RELEASE = ReleaseSpec(
    "labour",
    member="hlfs",
    encoding="latin-1",
    labels={
        "labour_status": re.compile("^Persons Employed,"),
        "regional_council": "Regional Council",
        "youth_age_group": "Youth age groups",
    },
)
CONSENTS_RELEASE = ReleaseSpec(
    "consents",
    member="Building consents by region (Quarterly).csv",
    encoding="utf-8-sig",
    labels={
        "series_title_1": "Series_title_1",
        "series_title_2": "Series_title_2",
        "series_title_3": "Series_title_3",
    },
)


def parse_series_columns(series: DataFrame) -> DataFrame:
    """Add ``period_date`` and its ``quarter`` start, and parse ``data_value`` as a number. Invalid input gives null."""
    return (
        series.withColumn("period_date", evaluate_once(parse_year_month("period_text")))
        .withColumn("data_value", evaluate_once(to_number("data_value")))
        .withColumn("quarter", trunc("period_date", "quarter"))
    )


def read_labour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored labour series and parse their periods and values."""
    return parse_series_columns(read_table(spark, input_dir, "labour_series"))


def read_consents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored consent series and parse their periods and values."""
    return parse_series_columns(read_table(spark, input_dir, "consent_series"))


def compute_quarterly_means(parsed_series: DataFrame, *also_by: str) -> DataFrame:
    """Compute ``mean_value`` for each coded series and quarter. It is null if the group has no numeric values."""
    valid_df = parsed_series.dropna(subset=["series_reference", "quarter"])
    return valid_df.groupBy(*CODED_SERIES_KEYS, "quarter", *also_by).agg(
        avg("data_value").alias("mean_value")
    )


def unpack_release(archives: DataFrame, release: ReleaseSpec) -> DataFrame:
    """Extract typed records from every archive that matches ``release``.

    ``problem`` is set for corrupt archives, archives missing the member, and records with an invalid period.
    """
    matching_archives = archives.filter(
        col("url").contains(RELEASE_LINKS[release.name])
    ).drop("url")
    records = read_zip_member(
        matching_archives,
        release.member,
        COMMON_HEADERS | release.labels,
        release.encoding,
    )
    problem = coalesce("problem", when(col("period_date").isNull(), INVALID_PERIOD))
    return parse_series_columns(records).withColumns(
        {"quarter_label": quarter_label("quarter"), "problem": problem}
    )
