"""The join, pivot and union recipes in DuckDB SQL."""

from areapulse.plans.benefits_sql import JOBSEEKERS_SQL, RELIEF_SQL
from areapulse.plans.consents_sql import QUARTERLY_CONSENTS_SQL
from areapulse.plans.overlays_sql import IS_ARRIVAL, build_overlay_sql
from areapulse.sources.tables_sql import LABOUR_SQL

JOBSEEKERS_BESIDE_RELIEF_SQL = f"""
SELECT economy_id, obs_date, j.geo, j.obs_value AS jobseekers, r.obs_value AS relief
FROM ({JOBSEEKERS_SQL}) j LEFT JOIN ({RELIEF_SQL}) r USING (economy_id, obs_date)
"""

PAIRED_ARRIVAL_DAYS_SQL = f"""
SELECT economy_id, y2019 AS base_day, y2022 AS paired_day FROM ({build_overlay_sql("economy_id", IS_ARRIVAL, "obs_date")})
"""

JOBSEEKER_OVERLAY_SQL = build_overlay_sql(
    "economy_id, geo", "resource_id = 'CPBEN7'", "obs_value"
)

EMPLOYMENT_BY_SEX_SQL = f"""
SELECT *
FROM (
    SELECT * FROM (SELECT economy_id, regional_council, quarter, sex, labour_status, data_value FROM ({LABOUR_SQL}))
    WHERE COLUMNS(*) IS NOT NULL
)
PIVOT (
    avg(data_value)
    FOR sex IN ('Male' AS men, 'Female' AS women, 'Both sexes' AS "all")
        labour_status IN ('Persons Employed in Labour Force' AS employed,
                          'Persons Unemployed in Labour Force' AS unemployed)
)
"""

CONSENT_TOTALS_SQL = f"""
SELECT *, coalesce(residential, 0) + coalesce(non_residential, 0) AS total FROM ({QUARTERLY_CONSENTS_SQL})
"""

ALL_QUARTERLY_ROWS_SQL = """
SELECT *, 0 AS source_no FROM labour_series UNION ALL BY NAME SELECT *, 1 AS source_no FROM consent_series
"""
