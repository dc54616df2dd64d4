"""DuckDB SQL for the long-format indicator store."""

from areapulse.sources.mobility import MEASURES
from areapulse.sources.tables_sql import (
    AREA_ROWS_SQL,
    CONSENTS_SQL,
    CURRENT_SQL,
    LABOUR_SQL,
)

INDICATOR_STORE_BUILD_SQL = f"""
WITH entries(source_name, economy_id, series_code, place, label1, label2, measure_name, period_date, entry) AS (
    SELECT 'feed', economy_id, resource_id, geo, label1, label2, measure_name, obs_date, obs_value FROM ({CURRENT_SQL})
    UNION ALL
    SELECT 'labour', economy_id, series_reference, regional_council, NULL, NULL, NULL, quarter, data_value
    FROM ({LABOUR_SQL})
    UNION ALL
    SELECT 'consents', economy_id, series_reference, series_title_1, NULL, NULL, NULL, quarter, data_value
    FROM ({CONSENTS_SQL})
    UNION ALL
    SELECT 'mobility', economy_id, measure, sub_region_1, NULL, NULL, NULL, report_date, points
    FROM ({AREA_ROWS_SQL}) UNPIVOT (points FOR measure IN ({", ".join(MEASURES)}))
)
SELECT * EXCLUDE (entry), avg(entry) AS mean_value, count(*) AS entry_count
FROM entries WHERE period_date IS NOT NULL AND entry IS NOT NULL
GROUP BY ALL
"""
