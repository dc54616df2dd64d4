"""DuckDB SQL implementation of the benefit table."""

from areapulse.sources.tables_sql import latest_deliveries_sql

JOBSEEKERS_SQL = latest_deliveries_sql("economy_id, geo", "resource_id = 'CPBEN7'")
RELIEF_SQL = latest_deliveries_sql(
    "economy_id",
    "resource_id = 'CPINC5' AND label1 = 'Total number of recipients of CIRP'",
)

RELIEF_SHARES_SQL = f"""
SELECT economy_id, obs_date,
       round_even(obs_value * CASE WHEN week <= 8 THEN 0.395 WHEN week <= 13 THEN 0.43 ELSE 0.49 END, 0)
           AS relief_recipients
FROM (SELECT *, row_number() OVER (PARTITION BY economy_id ORDER BY obs_date) - 1 AS week FROM ({RELIEF_SQL}))
"""

BENEFIT_RECIPIENTS_SQL = f"""
SELECT area_id, j.obs_date, coalesce(j.obs_value, 0) AS jobseekers, nullif(r.relief_recipients, 0) AS relief_recipients,
       jobseekers + coalesce(r.relief_recipients, 0) AS total_recipients
FROM areas a
JOIN ({JOBSEEKERS_SQL}) j ON j.economy_id = a.economy_id AND j.geo = a.metro_name
LEFT JOIN ({RELIEF_SHARES_SQL}) r ON r.economy_id = a.economy_id AND r.obs_date = j.obs_date
"""
