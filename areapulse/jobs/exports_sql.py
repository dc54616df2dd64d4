"""DuckDB SQL for the feed extracts and the cleared labour workbook."""

from areapulse.plans.labour_sql import (
    LABOUR_FORCE_GROWTH_SQL,
    LABOUR_FORCE_LEVELS_SQL,
    PARTICIPATION_RATE_SQL,
)
from areapulse.plans.trade_sql import DIRECTION
from areapulse.sources.tables_sql import CURRENT_SQL, SERIES_KEYS

FEED_EXTRACTS_SQL = f"""
WITH current AS ({CURRENT_SQL}),
extracts AS (
    SELECT 'jobseekers' AS extract_name, * FROM current WHERE resource_id = 'CPBEN7'
    UNION ALL
    SELECT 'relief', * FROM current WHERE resource_id = 'CPINC5' AND label1 = 'Total number of recipients of CIRP'
    UNION ALL
    SELECT {DIRECTION} AS direction, * FROM current
    WHERE resource_id = 'OSC1.1' AND obs_date >= DATE '2006-04-01' AND direction IS NOT NULL
    UNION ALL
    SELECT 'light_traffic', * FROM current WHERE resource_id = 'CPTRA5' AND label1 = 'Light vehicles'
    UNION ALL
    SELECT 'heavy_traffic', * FROM current WHERE resource_id = 'CPTRA5' AND label1 = 'Heavy vehicles'
    UNION ALL
    SELECT 'arrivals', * FROM current
    WHERE measure_name = 'Border crossings - arrivals' AND label1 = 'Total' AND obs_date >= DATE '2019-01-01'
)
SELECT extract_name, obs_id, economy_id, geo, label2, obs_date,
       (row_number() OVER (PARTITION BY extract_name, {SERIES_KEYS} ORDER BY obs_date) - 1)::INTEGER AS row_pos, obs_value
FROM extracts
"""

PUBLISHED_SLOTS_CLEAR_SQL = f"""
SELECT 0 AS slot, 'labour_force_levels' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
       'economy_id,region_name,quarter_label,active_labour_force,not_in_labour_force,working_age_population'
           AS column_names
FROM ({LABOUR_FORCE_LEVELS_SQL})
UNION ALL
SELECT 1, 'participation_rate', count(*), count(*), 'economy_id,region_name,quarter_label,participation_rate'
FROM ({PARTICIPATION_RATE_SQL})
UNION ALL
SELECT 2, 'labour_force_growth', count(*), count(*), 'economy_id,region_name,quarter_label,growth_rate,growth_level'
FROM ({LABOUR_FORCE_GROWTH_SQL})
"""
