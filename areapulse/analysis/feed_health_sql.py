"""DuckDB SQL for feed gaps and freshness, plus exact baselines for the approximate metrics."""

from areapulse.sources.tables_sql import (
    CURRENT_VALUES_SQL,
    DELIVERIES_SQL,
    SERIES_KEYS,
    series_join_condition,
)

SERIES_GAP_REPORT_SQL = f"""
WITH neighbours AS (
    SELECT {SERIES_KEYS}, obs_date AS last_before, lead(obs_date) OVER (s ORDER BY obs_date) AS first_after,
           CASE WHEN bool_and(day(obs_date) = 1) OVER s THEN 'monthly'
                WHEN count(DISTINCT isodow(obs_date)) OVER s = 1 THEN 'weekly'
                ELSE 'daily' END AS grain
    FROM ({CURRENT_VALUES_SQL}) WINDOW s AS (PARTITION BY {SERIES_KEYS})
)
SELECT *, (CASE grain WHEN 'monthly' THEN date_diff('month', last_before, first_after)
                      WHEN 'weekly' THEN (first_after - last_before) // 7
                      ELSE first_after - last_before END - 1)::INTEGER AS missing_periods
FROM neighbours WHERE missing_periods > 0
"""

SERIES_FRESHNESS_SQL = f"""
SELECT d.*, last_day, latest_value,
       ((SELECT max(fetched_at) FROM observations)::DATE - last_day)::INTEGER AS days_behind
FROM (
    SELECT {SERIES_KEYS}, count(DISTINCT obs_id) AS delivery_count, max(fetched_at) AS last_fetched_at
    FROM observations GROUP BY ALL
) d
LEFT JOIN (
    SELECT {SERIES_KEYS}, max(obs_date) AS last_day, arg_max(obs_value, obs_date) AS latest_value
    FROM ({CURRENT_VALUES_SQL}) GROUP BY ALL
) v ON {series_join_condition("d", "v")}
"""

EXACT_COVERAGE_SQL = f"""
SELECT resource_id, date_trunc('month', fetched_at)::DATE AS fetch_month, count(*) AS row_count,
       count(DISTINCT ({SERIES_KEYS})) AS series_count, count(DISTINCT ({SERIES_KEYS}, obs_date)) AS observation_count
FROM ({DELIVERIES_SQL}) WHERE obs_date IS NOT NULL
GROUP BY GROUPING SETS ((resource_id, fetch_month), (resource_id))
"""

ALL_DELAYS_SQL = f"""
SELECT resource_id, year(obs_date)::INTEGER AS obs_year, list(hours) AS delays
FROM (
    SELECT {SERIES_KEYS}, obs_date, min(epoch_us(fetched_at) - epoch_us(obs_date)) / 3600e6 AS hours
    FROM ({DELIVERIES_SQL}) WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""
