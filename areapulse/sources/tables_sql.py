"""DuckDB SQL for the cleaned source tables that the other SQL definitions build on."""

from areapulse.functions.expressions_sql import day, format_each, finite, number, period
from areapulse.sources.mobility import MEASURES

SERIES_KEYS = "economy_id, resource_id, geo, label1, label2, measure_name"

DELIVERIES_SQL = f"""
SELECT * REPLACE ({finite("obs_value")} AS obs_value), {day("period_text")} AS obs_date FROM observations
"""


def latest_deliveries_sql(keys: str, condition: str = "true") -> str:
    """Build a query for the latest delivery per key and date among the rows matching ``condition``."""
    return f"""
    SELECT * FROM ({DELIVERIES_SQL}) WHERE obs_date IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY {keys}, obs_date ORDER BY fetched_at DESC, obs_id DESC) = 1
    """


def series_join_condition(left: str, right: str) -> str:
    """Build a null-safe join condition on the series keys."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in SERIES_KEYS.split(", ")
    )


def _typed_series_sql(table: str) -> str:
    return f"""
    SELECT *, date_trunc('quarter', period_date)::DATE AS quarter
    FROM (SELECT * REPLACE ({number("data_value")} AS data_value), {period("period_text")} AS period_date FROM {table})
    """


CURRENT_SQL = latest_deliveries_sql(SERIES_KEYS)
CURRENT_VALUES_SQL = f"SELECT * FROM ({CURRENT_SQL}) WHERE obs_value IS NOT NULL"
LABOUR_SQL = _typed_series_sql("labour_series")
CONSENTS_SQL = _typed_series_sql("consent_series")

REPORTS_SQL = f"""
SELECT * REPLACE ({format_each(finite("{0}") + " AS {0}", (*MEASURES, "census_fips_code"))}) FROM mobility_reports
"""
AREA_ROWS_SQL = f"""
SELECT * FROM ({REPORTS_SQL}) WHERE sub_region_1 IS NOT NULL AND report_date IS NOT NULL AND sub_region_2 IS NULL
"""
AREA_DAYS_SQL = f"""
SELECT economy_id, sub_region_1, report_date, {format_each("avg({0}) AS {0}", MEASURES)} FROM ({AREA_ROWS_SQL}) GROUP BY ALL
"""
