"""DuckDB SQL implementation of the traffic and arrival overlays."""

from areapulse.functions.expressions_sql import full_window_sum
from areapulse.sources.tables_sql import latest_deliveries_sql

IS_ARRIVAL = "measure_name = 'Border crossings - arrivals' AND label1 = 'Total'"
SMOOTHED = f"round_even({full_window_sum('obs_value', 7)} / 7, 0)"


def build_overlay_sql(keys: str, condition: str, value_expr: str) -> str:
    """Build the overlay query for ``value_expr``, evaluated over the latest observations matching ``condition``."""
    return f"""
    WITH days AS (
        SELECT {keys}, struct_pack({keys}) AS series, obs_date, {value_expr} AS shown,
               row_number() OVER (PARTITION BY {keys}, year(obs_date) ORDER BY obs_date) AS position
        FROM ({latest_deliveries_sql(keys, condition)})
        WINDOW w AS (PARTITION BY {keys} ORDER BY obs_date)
    )
    SELECT base.* EXCLUDE (series, shown, position), base.shown AS y2019, later.shown AS y2022
    FROM days base
    LEFT JOIN (SELECT * FROM days WHERE year(obs_date) = 2022) later
        ON base.series IS NOT DISTINCT FROM later.series AND base.position = later.position
    WHERE year(base.obs_date) = 2019
    """


_COUNTER_KEYS = "economy_id, geo, label2"
LIGHT_TRAFFIC_OVERLAY_SQL = build_overlay_sql(
    _COUNTER_KEYS, "resource_id = 'CPTRA5' AND label1 = 'Light vehicles'", SMOOTHED
)
HEAVY_TRAFFIC_OVERLAY_SQL = build_overlay_sql(
    _COUNTER_KEYS, "resource_id = 'CPTRA5' AND label1 = 'Heavy vehicles'", SMOOTHED
)
ARRIVALS_OVERLAY_SQL = build_overlay_sql("economy_id", IS_ARRIVAL, "obs_value")
