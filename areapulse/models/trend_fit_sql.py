"""DuckDB SQL for fitting long-run trends to the labour series."""

from areapulse.analysis.labour_series_sql import POSITIVE_MEANS_SQL

SERIES_TREND_FIT_SQL = f"""
SELECT economy_id, series_reference, count(*) AS quarter_count, exp(regr_slope(y, x)) AS yearly_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)) AS projected
FROM (SELECT *, ln(mean_value) AS y, year(quarter) + quarter(quarter) / 4 AS x FROM ({POSITIVE_MEANS_SQL}))
GROUP BY ALL HAVING count(*) >= 8
"""
