"""DuckDB SQL implementation of the employment tables."""

from areapulse.functions.expressions_sql import (
    forward_fill,
    growth,
    label,
    snap_to_zero,
)
from areapulse.plans.regions_sql import REGION_WINDOW, join_economy_totals_sql
from areapulse.sources.tables_sql import LABOUR_SQL

EMPLOYMENT_MEANS_SQL = f"""
SELECT economy_id, regional_council AS region_name, quarter,
       avg(data_value) FILTER (labour_status = 'Persons Employed in Labour Force') AS employed,
       avg(data_value) FILTER (labour_status = 'Persons Unemployed in Labour Force') AS unemployed
FROM ({LABOUR_SQL})
WHERE series_reference GLOB 'HLFQ.S2[AB]3*' AND year(quarter) >= 1999
  AND COLUMNS(['regional_council', 'labour_status', 'data_value']) IS NOT NULL
GROUP BY ALL
"""

EMPLOYMENT_STATUS_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label,
       1000 * own.employed AS employed, 1000 * own.unemployed AS unemployed,
       {snap_to_zero("1000 * total.employed - 1000 * own.employed")} AS rest_employed,
       {snap_to_zero("1000 * total.unemployed - 1000 * own.unemployed")} AS rest_unemployed
FROM ({join_economy_totals_sql(EMPLOYMENT_MEANS_SQL)})
{REGION_WINDOW}
QUALIFY row_number() OVER w > 4
"""

EMPLOYMENT_GROWTH_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label,
       {growth("region", "lag(region, 4) OVER w")} AS region_growth,
       {growth("rest", "lag(rest, 4) OVER w")} AS rest_growth
FROM (
    SELECT *, {forward_fill("own.employed")} AS region, {forward_fill("total.employed - own.employed")} AS rest
    FROM ({join_economy_totals_sql(EMPLOYMENT_MEANS_SQL)}) {REGION_WINDOW}
)
{REGION_WINDOW}
QUALIFY row_number() OVER w > 4
"""
