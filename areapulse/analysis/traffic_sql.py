"""Traffic recovery and outlier detection in DuckDB SQL."""

from areapulse.sources.tables_sql import (
    CURRENT_VALUES_SQL,
    SERIES_KEYS,
    series_join_condition,
)

TRAFFIC_COUNTS_SQL = f"SELECT {SERIES_KEYS}, obs_date, obs_value FROM ({CURRENT_VALUES_SQL}) WHERE resource_id = 'CPTRA5'"

TRAFFIC_WEEKDAY_RECOVERY_SQL = f"""
WITH counts AS ({TRAFFIC_COUNTS_SQL})
SELECT a.* EXCLUDE (obs_date, obs_value), date_trunc('month', a.obs_date)::DATE AS month_start, count(*) AS paired_days,
       sum(a.obs_value) AS traffic, sum(b.obs_value) AS base_traffic,
       sum(a.obs_value) / nullif(sum(b.obs_value), 0) AS recovery
FROM counts a JOIN counts b
    ON {series_join_condition("a", "b")} AND week(a.obs_date) = week(b.obs_date) AND isodow(a.obs_date) = isodow(b.obs_date)
WHERE a.obs_date >= DATE '2020-01-01' AND isoyear(b.obs_date) = 2019
GROUP BY ALL
"""

TRAFFIC_OUTLIERS_SQL = f"""
WITH counts AS ({TRAFFIC_COUNTS_SQL})
SELECT *, if(obs_value > usual_value, 'high', 'low') AS direction
FROM (
    SELECT a.* EXCLUDE (neighbour_day), median(b.obs_value) AS usual_value
    FROM (SELECT *, obs_date + unnest([-14, -7, 7, 14]) AS neighbour_day FROM counts) a
    JOIN counts b ON {series_join_condition("a", "b")} AND b.obs_date = a.neighbour_day
    GROUP BY ALL HAVING count(*) >= 3
)
WHERE usual_value > 0 AND (obs_value > 2 * usual_value OR obs_value < usual_value / 2)
"""
