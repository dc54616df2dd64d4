"""DuckDB SQL for labour series growth, seasonal adjustment, reconciliation and ranking."""

from areapulse.functions.expressions_sql import (
    forward_fill,
    growth,
    label,
    snap_to_zero,
)
from areapulse.plans.employment_sql import EMPLOYMENT_GROWTH_SQL
from areapulse.sources.tables_sql import LABOUR_SQL

SERIES_CODE_WINDOW_SQL = (
    "WINDOW w AS (PARTITION BY economy_id, series_reference ORDER BY quarter)"
)

POSITIVE_MEANS_SQL = f"""
SELECT economy_id, series_reference, quarter, avg(data_value) AS mean_value
FROM ({LABOUR_SQL}) WHERE series_reference IS NOT NULL AND quarter IS NOT NULL AND data_value > 0 GROUP BY ALL
"""

SERIES_YEAR_ON_YEAR_SQL = f"""
WITH means AS (
    SELECT economy_id, series_reference, quarter, avg(data_value) AS mean_value
    FROM ({LABOUR_SQL}) WHERE series_reference IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL
)
SELECT economy_id, series_reference, {label("quarter")} AS quarter_label, mean_value,
       {snap_to_zero("mean_value - lag(mean_value, 4) OVER w")} AS year_change,
       {growth("carried", "lag(carried, 4) OVER w")} AS year_growth, lag({label("quarter")}, 4) OVER w AS base_quarter
FROM (SELECT *, {forward_fill("mean_value")} AS carried FROM means {SERIES_CODE_WINDOW_SQL})
{SERIES_CODE_WINDOW_SQL}
"""

SEASONAL_ADJUSTMENT_SQL = f"""
WITH means AS ({POSITIVE_MEANS_SQL}),
trends AS (
    SELECT a.*, quarter(a.quarter) AS season,
           CASE WHEN count(*) = 5
                THEN sum(b.mean_value * if(abs(date_diff('quarter', a.quarter, b.quarter)) = 2, 1, 2)) / 8 END AS trend
    FROM means a JOIN means b USING (economy_id, series_reference)
    WHERE abs(date_diff('quarter', a.quarter, b.quarter)) <= 2
    GROUP BY ALL
),
factors AS (
    SELECT *, CASE WHEN count(ratio) OVER s = 4 THEN ratio / avg(ratio) OVER s END AS seasonal_factor
    FROM (SELECT economy_id, series_reference, season, avg(mean_value / trend) AS ratio FROM trends GROUP BY ALL)
    WINDOW s AS (PARTITION BY economy_id, series_reference)
)
SELECT economy_id, series_reference, {label("quarter")} AS quarter_label, mean_value, trend, seasonal_factor,
       mean_value / seasonal_factor AS adjusted
FROM trends JOIN factors USING (economy_id, series_reference, season)
"""

REGIONAL_TOTAL_CHECK_SQL = f"""
WITH means AS (
    SELECT economy_id, regional_council, labour_status, quarter, avg(data_value) AS mean,
           regional_council = 'Total All Regional Councils' AS is_total
    FROM ({LABOUR_SQL})
    WHERE series_reference GLOB 'HLFQ.S2[ABCDZ]3*'
      AND COLUMNS(['regional_council', 'labour_status', 'quarter', 'data_value']) IS NOT NULL
    GROUP BY ALL
)
SELECT *, region_sum / nullif(published_total, 0) AS coverage
FROM (
    SELECT economy_id, labour_status, {label("quarter")} AS quarter_label,
           max(mean) FILTER (is_total) AS published_total, count(*) FILTER (NOT is_total) AS region_count,
           sum(mean) FILTER (NOT is_total) AS region_sum
    FROM means GROUP BY ALL
)
"""

AREA_GROWTH_RANKING_SQL = f"""
SELECT economy_id, region_name, quarter_label, region_growth,
       rank() OVER (PARTITION BY quarter_label ORDER BY round(region_growth, 9) DESC) AS overall_rank,
       rank() OVER (PARTITION BY quarter_label, economy_id ORDER BY round(region_growth, 9) DESC) AS economy_rank,
       count(*) OVER (PARTITION BY quarter_label) AS regions_ranked
FROM ({EMPLOYMENT_GROWTH_SQL}) WHERE region_growth IS NOT NULL
"""
