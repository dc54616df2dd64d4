"""DuckDB SQL for benefit recipient shares and lagged correlations."""

from areapulse.functions.expressions_sql import label
from areapulse.plans.benefits_sql import BENEFIT_RECIPIENTS_SQL
from areapulse.plans.labour_sql import STATUS_MEANS_SQL
from areapulse.sources.tables_sql import AREA_DAYS_SQL, latest_deliveries_sql

JOBSEEKER_SHARE_OF_LABOUR_FORCE_SQL = f"""
WITH levels AS (
    SELECT area_id, {label("quarter")} AS survey_quarter, 1000 * active AS labour_force,
           last_day(quarter + INTERVAL 2 MONTH) AS quarter_end
    FROM areas a JOIN ({STATUS_MEANS_SQL}) m ON m.economy_id = a.economy_id AND m.region_name = a.area_name
    WHERE year(quarter) >= 2000 AND active IS NOT NULL
)
SELECT b.area_id, obs_date, total_recipients, survey_quarter, labour_force,
       total_recipients / nullif(labour_force, 0) AS recipient_share
FROM ({BENEFIT_RECIPIENTS_SQL}) b ASOF LEFT JOIN levels l ON l.area_id = b.area_id AND b.obs_date > l.quarter_end
"""

AREA_TRAFFIC_SQL = latest_deliveries_sql(
    "economy_id, geo",
    "resource_id = 'CPTRA5' AND label1 = 'Light vehicles' AND label2 IS NULL",
)

MOBILITY_TRAFFIC_LEAD_LAG_SQL = f"""
SELECT area_id, lag_days, count(*) AS pair_count,
       CASE WHEN count(DISTINCT workplaces) > 1 AND count(DISTINCT obs_value) > 1
            THEN corr(workplaces, obs_value) END AS correlation
FROM areas a
JOIN (SELECT *, unnest(range(-7, 8))::INTEGER AS lag_days FROM ({AREA_DAYS_SQL})) m
    ON m.economy_id = a.economy_id AND m.sub_region_1 = a.area_name
JOIN ({AREA_TRAFFIC_SQL}) t
    ON t.economy_id = a.economy_id AND t.geo = a.area_name AND t.obs_date = m.report_date + lag_days
WHERE workplaces IS NOT NULL AND obs_value IS NOT NULL
GROUP BY ALL
"""
