"""Data quality violation counts for the source tables, in DuckDB SQL."""

from areapulse.sources.mobility import MEASURES
from areapulse.sources.tables_sql import (
    CONSENTS_SQL,
    DELIVERIES_SQL,
    LABOUR_SQL,
    REPORTS_SQL,
    SERIES_KEYS,
)


def _violation_counts_sql(
    table: str, typed_sql: str, series: str, period: str, value: str, required_expr: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, economy_id, row_count, row_count - distinct_rows AS repeated_rows, bad_periods,
           missing_values, coalesce(conflicts, 0) AS conflicting_keys
    FROM (
        SELECT economy_id, count(*) AS row_count, count(*) - count({period}) AS bad_periods,
               count(*) - count({required_expr}) AS missing_values
        FROM ({typed_sql}) GROUP BY ALL
    )
    JOIN (SELECT economy_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL)
        USING (economy_id)
    LEFT JOIN (
        SELECT economy_id, count(*) AS conflicts
        FROM (
            SELECT {series}, {period} FROM ({typed_sql}) WHERE {period} IS NOT NULL
            GROUP BY {series}, {period} HAVING count(DISTINCT {value}) > 1
        )
        GROUP BY ALL
    ) USING (economy_id)
    """


_SERIES_KEYS = "economy_id, series_reference"
_PLACE_KEYS = "economy_id, sub_region_1, sub_region_2, metro_area"
SOURCE_QUALITY_REPORT_SQL = "UNION ALL".join(
    [
        _violation_counts_sql(
            "labour_series",
            LABOUR_SQL,
            _SERIES_KEYS,
            "quarter",
            "data_value",
            "data_value",
        ),
        _violation_counts_sql(
            "consent_series",
            CONSENTS_SQL,
            _SERIES_KEYS,
            "quarter",
            "data_value",
            "data_value",
        ),
        _violation_counts_sql(
            "observations",
            DELIVERIES_SQL,
            SERIES_KEYS,
            "obs_date",
            "obs_value",
            "obs_value",
        ),
        _violation_counts_sql(
            "mobility_reports",
            REPORTS_SQL,
            _PLACE_KEYS,
            "report_date",
            "workplaces",
            " + ".join(MEASURES),
        ),
    ]
)
