"""The expected results of the publishing recipes in DuckDB SQL."""

from areapulse.functions.expressions_sql import format_each, format_number
from areapulse.plans.consents_sql import CONSENTS_ANNUAL_SQL, CONSENTS_GROWTH_SQL

_COUNT_COLUMNS = ("residential", "non_residential")
_GROWTH_COLUMNS = ("residential_growth", "non_residential_growth")

PUBLISHED_CONSENT_SLOTS_SQL = f"""
SELECT * FROM ({CONSENTS_ANNUAL_SQL}) JOIN ({CONSENTS_GROWTH_SQL}) USING (economy_id, region_name, quarter_label)
"""

CONSENT_SLOTS_WITHOUT_GROWTH_SQL = f"SELECT *, {format_each('NULL::DOUBLE AS {0}', _GROWTH_COLUMNS)} FROM ({CONSENTS_ANNUAL_SQL})"

CONSENTS_AS_DISPLAYED_SQL = f"""
SELECT economy_id::VARCHAR AS economy_id, nullif(region_name, '') AS region_name, quarter_label,
       {format_each(format_number("{0}", 0, grouped=True) + " AS {0}", _COUNT_COLUMNS)}
FROM ({CONSENTS_ANNUAL_SQL})
"""

_WHOLE_PERCENT_TEMPLATE = (
    "coalesce(" + format_number("{0} * 100", 0) + " || '%', '') AS {0}"
)
CONSENT_GROWTH_IN_WHOLE_PERCENT_SQL = f"""
SELECT * REPLACE ({format_each(_WHOLE_PERCENT_TEMPLATE, _GROWTH_COLUMNS)}) FROM ({CONSENTS_GROWTH_SQL})
"""
