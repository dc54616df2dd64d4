"""DuckDB SQL implementation of the mobility trend."""

from areapulse.functions.expressions_sql import (
    format_each,
    full_window_sum,
    snap_to_zero,
)
from areapulse.plans.mobility import TREND_MEASURES
from areapulse.sources.tables_sql import AREA_DAYS_SQL

MOBILITY_TREND_SQL = f"""
SELECT area_id, report_date, {format_each(snap_to_zero(full_window_sum("{0}", 7) + " / 7 / 100") + " AS {0}", TREND_MEASURES)}
FROM areas a JOIN ({AREA_DAYS_SQL}) d ON d.economy_id = a.economy_id AND d.sub_region_1 = a.area_name
WINDOW w AS (PARTITION BY area_id ORDER BY report_date)
QUALIFY report_date >= DATE '2021-01-01'
"""
