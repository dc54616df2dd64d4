"""The selection recipes in DuckDB SQL."""

from areapulse.functions.expressions_sql import format_each, label
from areapulse.plans.benefits_sql import JOBSEEKERS_SQL, RELIEF_SQL
from areapulse.plans.mobility import TREND_MEASURES
from areapulse.sources.mobility import MEASURES
from areapulse.sources.tables_sql import (
    AREA_ROWS_SQL,
    DELIVERIES_SQL,
    LABOUR_SQL,
    REPORTS_SQL,
    SERIES_KEYS,
)

TREND_COLUMNS_SQL = f"""
SELECT economy_id, sub_region_1, report_date, retail_and_recreation, workplaces, residential FROM ({REPORTS_SQL})
"""

PATRONAGE_WITHOUT_STALE_YEAR_SQL = "SELECT * EXCLUDE (y2022) FROM published_patronage"

REPORTS_UNDER_CHART_HEADINGS_SQL = f"""
SELECT economy_id, sub_region_1, report_date AS "Date", retail_and_recreation AS "Retail & Recreation",
       workplaces AS "Workplaces", residential AS "Residential"
FROM ({REPORTS_SQL})
"""

PATRONAGE_UNDER_YEAR_HEADINGS_SQL = """
SELECT * FROM published_patronage AS shown("Area", "Row", "Date", "2019", "2020", "2021", "2022")
"""

ECONOMY_WIDE_LABOUR_ROWS_SQL = (
    "SELECT * FROM labour_series WHERE regional_council = 'Total All Regional Councils'"
)

TOTAL_EMPLOYMENT_ROWS_SQL = "SELECT * FROM labour_series WHERE series_reference IN ('HLFQ.S2A3QZ', 'HLFQ.S2B3QZ')"

CHARTED_REPORTS_SQL = (
    f"SELECT * FROM ({TREND_COLUMNS_SQL}) WHERE report_date >= DATE '2021-01-01'"
)

BASE_YEAR_TRAFFIC_SQL = f"""
SELECT obs_id, {SERIES_KEYS}, obs_date, obs_value FROM ({DELIVERIES_SQL})
WHERE resource_id = 'CPTRA5' AND year(obs_date) = 2019
"""

LABOUR_SINCE_QUARTER_SQL = f"""
SELECT economy_id, series_reference, {label("quarter")} AS quarter_label, data_value
FROM ({LABOUR_SQL}) WHERE year(quarter) >= 2000
"""

COMPLETE_REPORTS_SQL = f"""
SELECT economy_id, sub_region_1, report_date, {", ".join(MEASURES)} FROM ({AREA_ROWS_SQL})
WHERE COLUMNS({list(MEASURES)}) IS NOT NULL
"""

REPORTS_ON_PARKS_OR_TRANSIT_SQL = f"""
SELECT economy_id, sub_region_1, report_date, parks, transit_stations FROM ({REPORTS_SQL})
WHERE (report_date IS NULL)::INTEGER + (parks IS NULL)::INTEGER + (transit_stations IS NULL)::INTEGER <= 1
"""

JOBSEEKERS_WITH_ZEROS_SQL = f"""
SELECT economy_id, geo, obs_date, coalesce(obs_value, 0) AS obs_value FROM ({JOBSEEKERS_SQL})
"""

RELIEF_WITHOUT_ZEROS_SQL = f"SELECT economy_id, obs_date, nullif(obs_value, 0) AS recipients FROM ({RELIEF_SQL})"

REPORTS_WITH_FRACTIONS_SQL = f"""
SELECT *, 0::DOUBLE AS baseline, {format_each("{0} / 100 AS {0}_fraction", TREND_MEASURES)} FROM ({TREND_COLUMNS_SQL})
"""
