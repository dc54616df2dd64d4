"""Schemas and readers for the source tables, each stored as ``<name>.parquet`` in an input directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areapulse.files import ClusterPath
from areapulse.functions.numbers import finite
from areapulse.session import tune_task_parallelism

SCHEMAS = {
    "areas": """
        area_id bigint, economy_id bigint, area_name string, metro_name string, seaport string, airport string,
        peer_name string""",
    "observations": """
        obs_id bigint, economy_id bigint, resource_id string, geo string, label1 string, label2 string,
        measure_name string, period_text string, obs_value double, fetched_at timestamp_ntz""",
    "feed_pages": """
        page_id bigint, pull_id bigint, economy_id bigint, request_url string, http_status int,
        fetched_at timestamp_ntz, body string""",
    "labour_series": """
        economy_id bigint, series_reference string, period_text string, data_value string, labour_status string,
        regional_council string, sex string, youth_age_group string""",
    "consent_series": """
        economy_id bigint, series_reference string, period_text string, data_value string, series_title_1 string,
        series_title_2 string, series_title_3 string""",
    "mobility_reports": """
        economy_id bigint, country_region_code string, country_region string, sub_region_1 string,
        sub_region_2 string, metro_area string, iso_3166_2_code string, census_fips_code double, report_date date,
        retail_and_recreation double, grocery_and_pharmacy double, parks double, transit_stations double,
        workplaces double, residential double""",
    "landing_pages": "snapshot_id bigint, economy_id bigint, url string, fetched_at timestamp_ntz, html string",
    "release_archives": "file_id bigint, economy_id bigint, url string, fetched_at timestamp_ntz, file_bytes binary",
    "workbook_files": """
        file_id bigint, area_id bigint, book_kind string, url string, fetched_at timestamp_ntz, file_bytes binary""",
    "csv_downloads": "file_id bigint, economy_id bigint, file_kind string, fetched_at timestamp_ntz, body string",
    "published_patronage": """
        area_id bigint, row_no int, date_text string, y2019 string, y2020 string, y2021 string, y2022 string""",
}

# Tables with one downloaded file per row. Decoding them costs far more than their size on disk suggests.
DOWNLOAD_TABLES = {
    "feed_pages",
    "landing_pages",
    "release_archives",
    "workbook_files",
    "csv_downloads",
}
_ROW_GROUP_BYTES = 128 << 20
_MIN_DECODE_BYTES = 32 << 10


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    Download tables too small to give each core a row group are repartitioned to parallelize decoding.
    Larger ones keep their input partitions, avoiding a shuffle. For other tables, tune the session's task parallelism.
    """
    path = table_path(input_dir, name)
    df = nullify_non_finite(spark.read.schema(SCHEMAS[name]).parquet(path))
    if name in DOWNLOAD_TABLES:
        size = ClusterPath(spark, path).size()
        cores = spark.sparkContext.defaultParallelism
        if _MIN_DECODE_BYTES < size < cores * _ROW_GROUP_BYTES:
            return df.repartition(
                min(cores, math.ceil(size / _MIN_DECODE_BYTES)), df.columns[0]
            )
    else:
        tune_task_parallelism(spark, ClusterPath(spark, path).matched_size())
    return df


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def largest_table_bytes(spark: SparkSession, input_dir: str) -> int:
    """Return the size on disk of the largest source table in the input directory."""
    paths = (ClusterPath(spark, table_path(input_dir, name)) for name in SCHEMAS)
    return max((path.size() for path in paths if path.exists()), default=0)


def check_schema(spark: SparkSession, input_dir: str, name: str) -> None:
    """Validate a stored table against its declared schema. A plain read would fill a renamed column with nulls."""
    actual_types = dict(spark.read.parquet(table_path(input_dir, name)).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name, "").removesuffix("_ntz")
        != field.dataType.simpleString().removesuffix("_ntz")
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
