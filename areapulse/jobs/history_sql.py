"""DuckDB SQL for the feed's version history and monthly snapshots."""

from areapulse.sources.tables_sql import DELIVERIES_SQL, SERIES_KEYS

_DELIVERY_WINDOW_SQL = (
    f"WINDOW w AS (PARTITION BY {SERIES_KEYS}, obs_date ORDER BY fetched_at, obs_id)"
)

FEED_REVISION_HISTORY_SQL = f"""
WITH openings AS (
    SELECT * FROM (SELECT DISTINCT * FROM ({DELIVERIES_SQL}) WHERE obs_date IS NOT NULL)
    {_DELIVERY_WINDOW_SQL}
    QUALIFY row_number() OVER w = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER w
)
SELECT {SERIES_KEYS}, obs_date, (row_number() OVER w)::INTEGER AS version_no, obs_value, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM openings {_DELIVERY_WINDOW_SQL}
"""

FEED_AS_OF_SNAPSHOT_SQL = f"""
WITH standing AS (
    SELECT *, lead(fetched_at, 1, TIMESTAMP 'infinity') OVER w AS replaced_at,
           last_value(obs_value) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS final_value
    FROM ({DELIVERIES_SQL}) WHERE obs_date IS NOT NULL {_DELIVERY_WINDOW_SQL}
)
SELECT {SERIES_KEYS}, cutoff::DATE AS cutoff_date, max(obs_date) AS obs_date, arg_max(obs_value, obs_date) AS known_value,
       arg_max_null(final_value, obs_date) AS final_value
FROM standing
JOIN generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2022-10-01', INTERVAL 1 MONTH) cutoffs(cutoff)
    ON fetched_at < cutoff AND cutoff <= replaced_at
WHERE obs_value IS NOT NULL
GROUP BY ALL
"""
