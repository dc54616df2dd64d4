"""DuckDB SQL for window calculations over feed series."""

from areapulse.functions.expressions_sql import (
    full_window_sum,
    growth,
    label,
    snap_to_zero,
)
from areapulse.sources.tables_sql import (
    CURRENT_SQL,
    CURRENT_VALUES_SQL,
    SERIES_KEYS,
    series_join_condition,
)

SERIES_WINDOW_SQL = f"WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY obs_date)"

SERIES_ROLLING_MEAN_SQL = f"""
SELECT {SERIES_KEYS}, obs_date, (row_number() OVER w - 1)::INTEGER AS row_pos, obs_value,
       {snap_to_zero(full_window_sum("obs_value", 7))} AS rolling_sum, {snap_to_zero(full_window_sum("obs_value", 7) + " / 7")} AS rolling_mean,
       (obs_date - lag(obs_date, 6) OVER w)::INTEGER AS span_days
FROM ({CURRENT_SQL}) {SERIES_WINDOW_SQL}
"""

SERIES_ANNUAL_TOTALS_SQL = f"""
WITH months AS (
    SELECT {SERIES_KEYS}, date_trunc('month', obs_date) AS month, avg(obs_value) AS mean
    FROM ({CURRENT_VALUES_SQL}) WHERE resource_id = 'OSC1.1' GROUP BY ALL
),
totals AS (
    SELECT a.* EXCLUDE (mean), sum(b.mean) AS annual_total
    FROM months a JOIN months b ON {series_join_condition("a", "b")} AND date_diff('month', b.month, a.month) BETWEEN 0 AND 11
    WHERE month(a.month) IN (3, 6, 9, 12)
    GROUP BY ALL HAVING count(*) = 12
)
SELECT a.* EXCLUDE (month, annual_total), {label("a.month")} AS quarter_label, a.annual_total,
       {growth("a.annual_total", "b.annual_total")} AS year_growth
FROM totals a LEFT JOIN totals b ON {series_join_condition("a", "b")} AND b.month = a.month - INTERVAL 1 YEAR
"""

SERIES_YEAR_OVERLAY_SQL = f"""
WITH days AS (
    SELECT {SERIES_KEYS}, obs_date,
           (row_number() OVER (PARTITION BY {SERIES_KEYS}, year(obs_date) ORDER BY obs_date) - 1)::INTEGER AS row_pos,
           obs_value
    FROM ({CURRENT_SQL})
)
SELECT a.* EXCLUDE (obs_value), a.obs_value AS y2019, b.obs_value AS y2020, c.obs_value AS y2021, d.obs_value AS y2022,
       (dayofyear(d.obs_date) - dayofyear(a.obs_date))::INTEGER AS drift_days
FROM days a
LEFT JOIN days b ON {series_join_condition("a", "b")} AND b.row_pos = a.row_pos AND year(b.obs_date) = 2020
LEFT JOIN days c ON {series_join_condition("a", "c")} AND c.row_pos = a.row_pos AND year(c.obs_date) = 2021
LEFT JOIN days d ON {series_join_condition("a", "d")} AND d.row_pos = a.row_pos AND year(d.obs_date) = 2022
WHERE year(a.obs_date) = 2019
"""

SERIES_EXPONENTIAL_SMOOTHING_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT {SERIES_KEYS}, obs_date, obs_value, dense_rank() OVER (ORDER BY {SERIES_KEYS}) AS series_no, row_number() OVER w AS n
    FROM ({CURRENT_SQL}) {SERIES_WINDOW_SQL}
),
steps(series_no, n, smoothed) AS (
    SELECT series_no, n, obs_value FROM days WHERE n = 1
    UNION ALL
    SELECT d.series_no, d.n, coalesce(0.25 * d.obs_value + 0.75 * s.smoothed, s.smoothed, d.obs_value)
    FROM steps s JOIN days d ON d.series_no = s.series_no AND d.n = s.n + 1
)
SELECT {SERIES_KEYS}, obs_date, obs_value, smoothed FROM days JOIN steps USING (series_no, n)
"""
