"""DuckDB SQL for the trade tables built from raw feed pages."""

from areapulse.plans.trade_sql import build_annual_growth_sql, build_annual_values_sql
from areapulse.sources.feed_pages_sql import CURRENT_RECORDS_SQL

TRADE_PAGES_JOB_SQL = f"""
WITH pulled AS ({CURRENT_RECORDS_SQL})
SELECT * FROM ({build_annual_values_sql("FROM pulled")})
LEFT JOIN ({build_annual_growth_sql("FROM pulled")}) USING (direction, area_id, obs_date, quarter_label)
"""
