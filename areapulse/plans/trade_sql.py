"""The trade tables in DuckDB SQL."""

from areapulse.functions.expressions_sql import full_window_sum, growth, label
from areapulse.plans.trade import GROWTH_COLUMNS, VALUE_COLUMNS
from areapulse.sources.tables_sql import CURRENT_SQL

DIRECTION = """
CASE WHEN label1 = 'Exports' AND measure_name = 'Free on board value' THEN 'exports'
     WHEN label1 = 'Imports' AND measure_name = 'Cost, insurance and freight value' THEN 'imports' END
"""
_FLOW_WINDOW = "WINDOW w AS (PARTITION BY direction, area_id ORDER BY obs_date)"


def build_monthly_trade_sql(observations_sql: str) -> str:
    """Build SQL for sea, air and total cargo by area, direction and date from a query of current observations."""
    return f"""
    SELECT area_id, direction, obs_date, max(mean) FILTER (label2 = seaport) AS sea,
           max(mean) FILTER (label2 = airport) AS air, max(mean) FILTER (label2 = 'Total All Cargo') AS total
    FROM areas JOIN (
        SELECT economy_id, label2, {DIRECTION} AS direction, obs_date, avg(obs_value) AS mean FROM ({observations_sql})
        WHERE resource_id = 'OSC1.1' AND obs_date >= DATE '2006-04-01' AND obs_value IS NOT NULL
        GROUP BY ALL
    ) USING (economy_id)
    WHERE label2 IN (seaport, airport, 'Total All Cargo') AND COLUMNS(['direction', 'seaport', 'airport']) IS NOT NULL
    GROUP BY ALL
    """


def _build_quarter_ends_sql(observations_sql: str) -> str:
    return f"""
    SELECT direction, area_id, obs_date, {label("obs_date")} AS quarter_label, sea_value, air_value,
           sea_value + air_value AS area_ports, all_ports - area_ports AS other_ports, all_ports
    FROM (
        SELECT *, 1000 * {full_window_sum("sea", 12)} AS sea_value, 1000 * {full_window_sum("air", 12)} AS air_value,
               1000 * {full_window_sum("total", 12)} AS all_ports
        FROM ({build_monthly_trade_sql(observations_sql)}) {_FLOW_WINDOW}
    )
    WHERE sea_value + air_value + all_ports IS NOT NULL
    {_FLOW_WINDOW}
    QUALIFY row_number() OVER w % 3 = 1
    """


def build_annual_values_sql(observations_sql: str) -> str:
    """Build SQL for trailing annual exports and imports."""
    return f"SELECT * FROM ({_build_quarter_ends_sql(observations_sql)}) {_FLOW_WINDOW} QUALIFY row_number() OVER w > 4"


def build_annual_growth_sql(observations_sql: str) -> str:
    """Build SQL for the year-on-year growth of annual exports and imports."""
    growth_exprs = (
        f"{growth(value, f'lag({value}, 4) OVER w')} AS {name}"
        for name, value in zip(GROWTH_COLUMNS, VALUE_COLUMNS)
    )
    return f"""
    SELECT direction, area_id, obs_date, quarter_label, {", ".join(growth_exprs)} FROM ({_build_quarter_ends_sql(observations_sql)})
    {_FLOW_WINDOW}
    QUALIFY {" + ".join(GROWTH_COLUMNS)} IS NOT NULL
    """


EXPORTS_ANNUAL_SQL = f"SELECT * EXCLUDE (direction) FROM ({build_annual_values_sql(CURRENT_SQL)}) WHERE direction = 'exports'"
EXPORTS_GROWTH_SQL = f"SELECT * EXCLUDE (direction) FROM ({build_annual_growth_sql(CURRENT_SQL)}) WHERE direction = 'exports'"
IMPORTS_ANNUAL_SQL = f"SELECT * EXCLUDE (direction) FROM ({build_annual_values_sql(CURRENT_SQL)}) WHERE direction = 'imports'"
IMPORTS_GROWTH_SQL = f"SELECT * EXCLUDE (direction) FROM ({build_annual_growth_sql(CURRENT_SQL)}) WHERE direction = 'imports'"
