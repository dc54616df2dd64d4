"""DuckDB SQL implementation of the labour force tables."""

from areapulse.functions.expressions_sql import (
    forward_fill,
    growth,
    label,
    snap_to_zero,
)
from areapulse.plans.regions_sql import REGION_WINDOW
from areapulse.sources.tables_sql import LABOUR_SQL

STATUS_MEANS_SQL = f"""
SELECT economy_id, regional_council AS region_name, quarter,
       avg(data_value) FILTER (labour_status = 'Total Labour Force') AS active,
       avg(data_value) FILTER (labour_status = 'Not in Labour Force') AS inactive,
       avg(data_value) FILTER (labour_status = 'Working Age Population') AS population,
       avg(data_value) FILTER (labour_status = 'Labour Force Participation Rate') AS participation
FROM ({LABOUR_SQL})
WHERE series_reference GLOB 'HLFQ.S2[CDEZ]3*'
  AND COLUMNS(['regional_council', 'labour_status', 'quarter', 'data_value']) IS NOT NULL
GROUP BY ALL
"""

LABOUR_FORCE_LEVELS_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label, 1000 * active AS active_labour_force,
       1000 * inactive AS not_in_labour_force, 1000 * population AS working_age_population
FROM ({STATUS_MEANS_SQL}) WHERE year(quarter) >= 2000
"""

PARTICIPATION_RATE_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label, participation / 100 AS participation_rate
FROM ({STATUS_MEANS_SQL}) WHERE year(quarter) >= 2000
"""

LABOUR_FORCE_GROWTH_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label,
       {growth("carried", "lag(carried, 4) OVER w")} AS growth_rate,
       {snap_to_zero("1000 * (active - lag(active, 4) OVER w)")} AS growth_level
FROM (SELECT *, {forward_fill("active")} AS carried FROM ({STATUS_MEANS_SQL}) {REGION_WINDOW})
{REGION_WINDOW}
QUALIFY year(quarter) >= 2000
"""
