"""DuckDB SQL that computes smoothed traffic as a full rebuild from all observations."""

from areapulse.plans.overlays_sql import SMOOTHED
from areapulse.sources.tables_sql import CURRENT_SQL, SERIES_KEYS

TRAFFIC_INCREMENTAL_REFRESH_SQL = f"""
SELECT {SERIES_KEYS}, obs_date, obs_value, {SMOOTHED} AS smoothed FROM ({CURRENT_SQL}) WHERE resource_id = 'CPTRA5'
WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY obs_date)
"""
