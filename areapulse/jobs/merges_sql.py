"""DuckDB SQL for the results of the feed merges."""

from areapulse.sources.feed_pages_sql import CURRENT_RECORDS_SQL
from areapulse.sources.tables_sql import CURRENT_SQL, SERIES_KEYS, series_join_condition

FEED_CURRENT_UPSERT_SQL = f"SELECT {SERIES_KEYS}, obs_date, obs_value, obs_id, fetched_at FROM ({CURRENT_SQL})"

FEED_PAGES_MERGE_SQL = f"""
SELECT p.economy_id, p.resource_id, p.geo, p.label1, p.label2, p.measure_name, p.obs_date,
       CASE WHEN s.obs_id IS NULL THEN 'inserted'
            WHEN p.fetched_at <= s.fetched_at THEN 'stale'
            WHEN p.obs_value IS NOT DISTINCT FROM s.obs_value THEN 'unchanged'
            ELSE 'updated' END AS change_kind,
       s.obs_value AS old_value, if(change_kind = 'stale', s.obs_value, p.obs_value) AS merged_value
FROM ({CURRENT_RECORDS_SQL}) p LEFT JOIN ({CURRENT_SQL}) s ON {series_join_condition("p", "s")} AND p.obs_date = s.obs_date
"""
