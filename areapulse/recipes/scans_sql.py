"""The feed scan recipes in DuckDB SQL."""

from areapulse.functions.expressions_sql import format_each
from areapulse.sources.feed_pages_sql import RESPONSES_SQL
from areapulse.sources.tables_sql import DELIVERIES_SQL

_FIELDS = (
    "ResourceID",
    "Geo",
    "Label1",
    "Label2",
    "Measure",
    "Period",
    "Value",
    "Status.Code",
    "Status.Revision",
)
FLAT_PAGE_RECORDS_SQL = f"""
SELECT page_id, record_no, {format_each('''record ->> '$.{0}' AS "{0}" ''', _FIELDS)}
FROM (
    SELECT page_id, unnest(page -> '$.value[*]') AS record,
           generate_subscripts(page -> '$.value[*]', 1)::INTEGER AS record_no
    FROM feed_pages JOIN ({RESPONSES_SQL}) USING (page_id) WHERE is_good
)
"""

EXPORT_DELIVERIES_SQL = f"""
SELECT obs_id, economy_id, label2, obs_date, obs_value FROM ({DELIVERIES_SQL})
WHERE resource_id = 'OSC1.1' AND label1 = 'Exports' AND measure_name = 'Free on board value'
  AND obs_date >= DATE '2006-04-01'
"""
