"""DuckDB SQL for the union of the light and heavy traffic overlays."""

from areapulse.plans.overlays_sql import (
    HEAVY_TRAFFIC_OVERLAY_SQL,
    LIGHT_TRAFFIC_OVERLAY_SQL,
)

STREAM_TRAFFIC_OVERLAY_SQL = f"""
SELECT 'Light vehicles' AS label1, * FROM ({LIGHT_TRAFFIC_OVERLAY_SQL})
UNION ALL
SELECT 'Heavy vehicles', * FROM ({HEAVY_TRAFFIC_OVERLAY_SQL})
"""
