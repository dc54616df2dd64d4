"""DuckDB SQL queries for feed pull states and records."""

from areapulse.functions.expressions_sql import day, number
from areapulse.sources.tables_sql import SERIES_KEYS

RESPONSES_SQL = """
SELECT *, coalesce(http_status = 200 AND json_type(page, '$.value') = 'ARRAY', false) AS is_good
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS page FROM feed_pages)
"""

COUNTED_PAGES_SQL = f"""
SELECT *, NOT contains(request_url, '$skiptoken') AS is_first,
       CASE WHEN NOT contains(request_url, '$top') THEN page ->> '$."@odata.nextLink"' END AS link
FROM ({RESPONSES_SQL})
WHERE is_good AND NOT (contains(request_url, '$top') AND contains(request_url, '$skiptoken'))
QUALIFY row_number() OVER (PARTITION BY pull_id, request_url ORDER BY fetched_at DESC, page_id DESC) = 1
"""

FEED_PULL_AUDIT_SQL = f"""
WITH counted AS ({COUNTED_PAGES_SQL})
SELECT pull_id, count(*) AS responses, count(*) FILTER (NOT is_good) AS failed_responses,
       (SELECT count(*) FROM counted c WHERE c.pull_id = r.pull_id) AS page_count,
       (SELECT coalesce(sum(json_array_length(c.page, '$.value')), 0)::BIGINT
        FROM counted c WHERE c.pull_id = r.pull_id) AS record_count,
       CASE WHEN pull_id NOT IN (SELECT pull_id FROM counted WHERE is_first) THEN 'no_start'
            WHEN pull_id IN (SELECT a.pull_id FROM counted a
                             ANTI JOIN counted b ON a.pull_id = b.pull_id AND a.link = b.request_url
                             WHERE a.link IS NOT NULL) THEN 'truncated'
            WHEN pull_id NOT IN (SELECT pull_id FROM counted WHERE link IS NULL) THEN 'looping'
            ELSE 'complete' END AS pull_state
FROM ({RESPONSES_SQL}) r
GROUP BY pull_id
"""

PULLED_RECORDS_SQL = f"""
WITH elements AS (
    SELECT page_id, pull_id, economy_id, fetched_at, unnest(page -> '$.value[*]') AS record,
           generate_subscripts(page -> '$.value[*]', 1)::INTEGER AS record_no
    FROM ({COUNTED_PAGES_SQL})
    WHERE pull_id IN (SELECT pull_id FROM ({FEED_PULL_AUDIT_SQL}) WHERE pull_state = 'complete')
)
SELECT page_id, record_no, pull_id, economy_id, record ->> 'ResourceID' AS resource_id, record ->> 'Geo' AS geo,
       record ->> 'Label1' AS label1, record ->> 'Label2' AS label2, record ->> 'Measure' AS measure_name,
       record ->> 'Period' AS period_text, {day("period_text")} AS obs_date,
       {number("(record ->> 'Value')")} AS obs_value, record ->> '$.Status.Code' AS status_code,
       TRY_CAST(record ->> '$.Status.Revision' AS INTEGER) AS status_revision, fetched_at
FROM elements
"""

CURRENT_RECORDS_SQL = f"""
SELECT * FROM ({PULLED_RECORDS_SQL}) WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, obs_date ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1
"""
