"""The value parsing, conversion and formatting recipes in DuckDB SQL."""

from areapulse.functions.expressions_sql import (
    day,
    format_each,
    label,
    number,
    format_number,
)
from areapulse.plans.labour_sql import STATUS_MEANS_SQL
from areapulse.plans.trade_sql import build_monthly_trade_sql
from areapulse.sources.tables_sql import (
    CURRENT_SQL,
    DELIVERIES_SQL,
    LABOUR_SQL,
    REPORTS_SQL,
    SERIES_KEYS,
)

LABOUR_PERIOD_DATES_SQL = (
    f"SELECT economy_id, series_reference, period_text, period_date FROM ({LABOUR_SQL})"
)

PATRONAGE_DATES_SQL = f"""
SELECT area_id, row_no, date_text, CASE WHEN contains(date_text, '-') THEN {day("date_text")} END AS base_date
FROM published_patronage
"""

DELIVERY_DAYS_SQL = f"SELECT obs_id, period_text, obs_date FROM ({DELIVERIES_SQL})"

REPORT_QUARTERS_SQL = f"""
SELECT economy_id, sub_region_1, report_date, {label("report_date")} AS quarter_label FROM mobility_reports
"""

LABOUR_NUMBERS_SQL = f"""
SELECT economy_id, series_reference, period_text, data_value, {number("data_value")} AS number FROM labour_series
"""

_PARSE_NUMBER_TEMPLATE = number("replace({0}, ',', '')") + " AS {0}"
PATRONAGE_NUMBERS_SQL = f"""
SELECT * REPLACE ({format_each(_PARSE_NUMBER_TEMPLATE, ("y2019", "y2020", "y2021", "y2022"))}) FROM published_patronage
"""

LABOUR_IN_PLAIN_UNITS_SQL = f"""
SELECT * REPLACE (active * 1000 AS active, inactive * 1000 AS inactive, population * 1000 AS population,
                  participation / 100 AS participation)
FROM ({STATUS_MEANS_SQL})
"""

MONTHLY_PORT_SPLIT_SQL = f"""
SELECT *, sea + air AS area_ports, total - (sea + air) AS other_ports FROM ({build_monthly_trade_sql(CURRENT_SQL)})
"""

LABOUR_IN_WHOLE_NUMBERS_SQL = f"""
SELECT economy_id, series_reference, period_text, data_value, round_even(data_value, 0) AS rounded FROM ({LABOUR_SQL})
"""

DISPLAYED_DELIVERIES_SQL = f"""
SELECT obs_id, {format_number("obs_value", 0, grouped=True)} AS as_count, {format_number("obs_value", 1)} AS as_index,
       replace('$' || as_count, '$-', '-$') AS as_money
FROM ({DELIVERIES_SQL})
"""

DISPLAYED_WORKPLACE_CHANGES_SQL = f"""
SELECT economy_id, sub_region_1, report_date, {format_number("workplaces", 0)} || '%' AS whole_percent,
       {format_number("workplaces", 1)} || '%' AS tenths_of_percent
FROM ({REPORTS_SQL})
"""

DISPLAYED_REPORT_DATES_SQL = """
SELECT economy_id, sub_region_1, report_date, strftime(report_date, '%d-%b-%y') AS short_date,
       strftime(report_date, '%Y-%m-%d') AS iso_date, strftime(report_date, '%d-%b') AS day_of_year
FROM mobility_reports
"""

SERIES_TITLES_SQL = f"SELECT DISTINCT {SERIES_KEYS}, concat_ws('-', {SERIES_KEYS}) AS title FROM observations"
