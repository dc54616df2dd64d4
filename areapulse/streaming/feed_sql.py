"""DuckDB SQL for the expected contents of the streaming feed tables once all input has been processed."""

from areapulse.sources.feed_pages_sql import FEED_PULL_AUDIT_SQL
from areapulse.sources.tables_sql import DELIVERIES_SQL, SERIES_KEYS

STREAM_FEED_PULLS_SQL = f"""
SELECT pull_id, page_count, record_count, pull_state, max(fetched_at) AS last_fetched_at
FROM ({FEED_PULL_AUDIT_SQL}) JOIN feed_pages USING (pull_id) GROUP BY ALL
"""

STREAM_DELIVERY_COUNTS_SQL = f"""
SELECT economy_id, resource_id, date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS delivery_count,
       count(*) FILTER (obs_value IS NULL) AS null_values, count(*) FILTER (obs_date IS NULL) AS invalid_days,
       count(*) FILTER (fetched_at::DATE - obs_date > 60) AS old_days
FROM (SELECT DISTINCT * FROM ({DELIVERIES_SQL})) GROUP BY ALL
"""

STREAM_REVISION_ALERTS_SQL = f"""
SELECT {SERIES_KEYS}, obs_date, first(obs_value ORDER BY fetched_at, obs_id) AS initial_value,
       last(obs_value ORDER BY fetched_at, obs_id) AS latest_value, max(fetched_at) AS revised_at
FROM ({DELIVERIES_SQL}) WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL
GROUP BY ALL HAVING 20 * abs(latest_value - initial_value) > abs(initial_value)
"""
