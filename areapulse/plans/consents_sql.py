"""DuckDB SQL implementation of the building consent tables."""

from areapulse.functions.expressions_sql import (
    forward_fill,
    full_window_sum,
    growth,
    label,
)
from areapulse.plans.regions_sql import REGION_WINDOW
from areapulse.sources.tables_sql import CONSENTS_SQL

QUARTERLY_CONSENTS_SQL = f"""
SELECT economy_id, series_title_1 AS region_name, quarter,
       avg(data_value) FILTER (series_title_2 = 'Residential buildings') AS residential,
       avg(data_value) FILTER (series_title_2 = 'Non-residential buildings') AS non_residential
FROM ({CONSENTS_SQL})
WHERE series_reference GLOB 'BLDQ.SF[0-9][0-9][12]000A1A'
  AND COLUMNS(['series_title_1', 'series_title_2', 'quarter', 'data_value']) IS NOT NULL
GROUP BY ALL
"""

CONSENT_SUMS_SQL = f"""
SELECT economy_id, region_name, quarter,
       {full_window_sum("residential", 4)} AS residential, {full_window_sum("non_residential", 4)} AS non_residential
FROM ({QUARTERLY_CONSENTS_SQL}) WHERE year(quarter) >= 2006
{REGION_WINDOW}
"""

CONSENTS_ANNUAL_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label, residential, non_residential
FROM ({CONSENT_SUMS_SQL})
{REGION_WINDOW}
QUALIFY row_number() OVER w > 8
"""

CONSENTS_GROWTH_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label,
       {growth("homes", "lag(homes, 4) OVER w")} AS residential_growth,
       {growth("other", "lag(other, 4) OVER w")} AS non_residential_growth
FROM (
    SELECT *, {forward_fill("residential")} AS homes, {forward_fill("non_residential")} AS other
    FROM ({CONSENT_SUMS_SQL}) {REGION_WINDOW}
)
{REGION_WINDOW}
QUALIFY row_number() OVER w > 8
"""
