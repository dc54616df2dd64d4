"""DuckDB SQL equivalents of the sorting and window recipes."""

from areapulse.analysis.feed_series_sql import SERIES_WINDOW_SQL
from areapulse.analysis.labour_series_sql import SERIES_CODE_WINDOW_SQL
from areapulse.functions.expressions_sql import forward_fill, full_window_sum, growth
from areapulse.plans.benefits_sql import JOBSEEKERS_SQL
from areapulse.plans.overlays_sql import IS_ARRIVAL
from areapulse.sources.tables_sql import CONSENTS_SQL, CURRENT_SQL, SERIES_KEYS

CONSENT_MEANS_SQL = f"""
SELECT economy_id, series_reference, quarter, avg(data_value) AS mean_value
FROM ({CONSENTS_SQL}) WHERE series_reference IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL
"""

CONSENT_SERIES_GROWTH_SQL = f"""
SELECT * EXCLUDE (carried), {growth("carried", "lag(carried, 4) OVER w")} AS growth
FROM (SELECT *, {forward_fill("mean_value")} AS carried FROM ({CONSENT_MEANS_SQL}) {SERIES_CODE_WINDOW_SQL}) {SERIES_CODE_WINDOW_SQL}
"""

CONSENT_SERIES_CHANGE_SQL = f"""
SELECT *, mean_value - lag(mean_value, 4) OVER w AS change FROM ({CONSENT_MEANS_SQL}) {SERIES_CODE_WINDOW_SQL}
"""

NUMBERED_CONSENT_QUARTERS_SQL = f"""
SELECT *, (row_number() OVER w - 1)::INTEGER AS row_pos FROM ({CONSENT_MEANS_SQL}) {SERIES_CODE_WINDOW_SQL}
"""

CONSENTS_AFTER_FIRST_YEAR_SQL = f"SELECT * FROM ({CONSENT_MEANS_SQL}) {SERIES_CODE_WINDOW_SQL} QUALIFY row_number() OVER w > 4"

CARGO_TRAILING_TOTALS_SQL = f"""
SELECT {SERIES_KEYS}, obs_date, {full_window_sum("obs_value", 12)} AS annual_total
FROM ({CURRENT_SQL}) WHERE resource_id = 'OSC1.1' {SERIES_WINDOW_SQL}
"""

QUARTERLY_CARGO_TOTALS_SQL = f"""
SELECT * FROM ({CARGO_TRAILING_TOTALS_SQL}) WHERE annual_total IS NOT NULL
{SERIES_WINDOW_SQL} QUALIFY row_number() OVER w % 3 = 1
"""

SMOOTHED_ARRIVALS_SQL = f"""
SELECT {SERIES_KEYS}, obs_date, {full_window_sum("obs_value", 7)} / 7 AS mean
FROM ({CURRENT_SQL}) WHERE {IS_ARRIVAL} AND obs_date >= DATE '2019-01-01' {SERIES_WINDOW_SQL}
"""

JOBSEEKERS_IN_ORDER_SQL = f"""
SELECT economy_id, geo, obs_date, obs_value FROM ({JOBSEEKERS_SQL}) ORDER BY economy_id, geo NULLS FIRST, obs_date
"""
