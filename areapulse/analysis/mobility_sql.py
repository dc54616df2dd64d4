"""DuckDB SQL for the mobility analyses, plus the exact values underlying the approximate percentile bands."""

from areapulse.functions.expressions_sql import format_each, snap_to_zero
from areapulse.plans.mobility_sql import MOBILITY_TREND_SQL
from areapulse.sources.mobility import MEASURES
from areapulse.sources.tables_sql import AREA_DAYS_SQL

KNOWN_DAYS_SQL = f"SELECT * FROM ({AREA_DAYS_SQL}) UNPIVOT (mean FOR measure_name IN ({', '.join(MEASURES)}))"

_LINEAR_INTERPOLATION_SQL = "b.mean + (a.mean - b.mean) * (c.day - b.report_date) / greatest(a.report_date - b.report_date, 1)"
MOBILITY_GAP_FILL_SQL = f"""
WITH known AS (SELECT *, (economy_id, sub_region_1, measure_name) AS series FROM ({KNOWN_DAYS_SQL})),
calendar AS (
    SELECT series, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day
    FROM known GROUP BY series
)
SELECT b.economy_id, b.sub_region_1, b.measure_name, c.day AS report_date, c.day <> b.report_date AS is_filled,
       {snap_to_zero("b.mean")} AS carried, {snap_to_zero(_LINEAR_INTERPOLATION_SQL)} AS interpolated
FROM calendar c
ASOF JOIN known b ON b.series = c.series AND c.day >= b.report_date
ASOF JOIN known a ON a.series = c.series AND c.day <= a.report_date
"""

MOBILITY_MONTHLY_ROLLUP_SQL = f"""
SELECT CASE WHEN economy_id IS NULL THEN 'all' WHEN sub_region_1 IS NULL THEN 'economy' ELSE 'area' END AS geo_level,
       economy_id, sub_region_1, date_trunc('month', report_date)::DATE AS month_start, count(*) AS area_days,
       {format_each("avg({0}) / 100 AS {0}", MEASURES)}
FROM ({AREA_DAYS_SQL})
GROUP BY month_start, ROLLUP (economy_id, sub_region_1)
"""

MOBILITY_SLUMP_SPELLS_SQL = f"""
WITH trend AS (SELECT *, round(retail_and_recreation, 9) AS level FROM ({MOBILITY_TREND_SQL})),
spells AS (
    SELECT area_id, min(report_date) AS start_date, max(report_date) AS end_date, count(*)::INTEGER AS spell_days,
           min(retail_and_recreation) AS lowest
    FROM (
        SELECT *, report_date - (row_number() OVER (PARTITION BY area_id ORDER BY report_date))::INTEGER AS spell
        FROM trend WHERE level <= -0.3
    )
    GROUP BY area_id, spell
)
SELECT *, (SELECT min(report_date) FROM trend t
           WHERE t.area_id = s.area_id AND t.report_date > s.end_date AND t.level >= -0.1) AS recovered_on
FROM spells s
"""

DAILY_AREA_MEANS_SQL = f"SELECT report_date, measure_name, list(mean) AS means FROM ({KNOWN_DAYS_SQL}) GROUP BY ALL"
