"""DuckDB SQL for annual trade balances by port."""

from areapulse.plans.trade_sql import DIRECTION
from areapulse.sources.tables_sql import CURRENT_VALUES_SQL

PORT_TRADE_BALANCE_SQL = f"""
WITH days AS (
    SELECT economy_id, label2, {DIRECTION} AS direction, obs_date, avg(obs_value) AS mean
    FROM ({CURRENT_VALUES_SQL}) WHERE resource_id = 'OSC1.1' AND direction IS NOT NULL GROUP BY ALL
),
years AS (
    SELECT economy_id, label2 AS port_name, year(obs_date)::INTEGER AS trade_year,
           1000 * sum(mean) FILTER (direction = 'exports') AS exports,
           1000 * sum(mean) FILTER (direction = 'imports') AS imports
    FROM days GROUP BY ALL
)
SELECT p.*, p.exports - p.imports AS balance, p.exports / nullif(t.exports, 0) AS export_share
FROM years p
LEFT JOIN years t ON t.economy_id = p.economy_id AND t.trade_year = p.trade_year AND t.port_name = 'Total All Cargo'
WHERE p.port_name <> 'Total All Cargo'
"""
