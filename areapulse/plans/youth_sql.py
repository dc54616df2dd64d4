"""The youth tables in DuckDB SQL."""

from areapulse.functions.expressions_sql import label
from areapulse.plans.regions_sql import join_economy_totals_sql
from areapulse.sources.tables_sql import LABOUR_SQL

YOUTH_MEANS_SQL = f"""
SELECT economy_id, regional_council AS region_name, quarter, avg(data_value) AS rate
FROM ({LABOUR_SQL})
WHERE series_reference GLOB 'HLFQ.S8CJ*9' AND year(quarter) >= 2007 AND data_value IS NOT NULL
GROUP BY ALL
"""

NEET_BY_LOCATION_SQL = f"""
SELECT economy_id, region_name, {label("quarter")} AS quarter_label,
       own.rate / 100 AS region_rate, total.rate / 100 AS economy_rate
FROM ({join_economy_totals_sql(YOUTH_MEANS_SQL)})
"""

NEET_BY_AGE_SQL = f"""
SELECT economy_id, regional_council AS region_name, {label("quarter")} AS quarter_label,
       avg(data_value) FILTER (youth_age_group = 'Ages 15 to 19') / 100 AS ages_15_19,
       avg(data_value) FILTER (youth_age_group = 'Ages 20 to 24') / 100 AS ages_20_24,
       avg(data_value) FILTER (youth_age_group = 'Ages 15 to 24') / 100 AS ages_15_24
FROM ({LABOUR_SQL})
WHERE series_reference GLOB 'HLFQ.S8CJ*[129]' AND year(quarter) >= 2007
  AND COLUMNS(['regional_council', 'youth_age_group', 'data_value']) IS NOT NULL
GROUP BY ALL
"""
