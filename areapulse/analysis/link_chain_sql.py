"""DuckDB SQL for reconstructing feed page order."""

from areapulse.sources.feed_pages_sql import COUNTED_PAGES_SQL

FEED_LINK_CHAIN_SQL = f"""
WITH RECURSIVE counted AS ({COUNTED_PAGES_SQL}),
linked AS (
    SELECT a.page_id, a.pull_id, a.is_first, a.link, b.page_id AS target,
           count(*) OVER (PARTITION BY a.pull_id) AS pull_pages
    FROM counted a LEFT JOIN counted b ON b.pull_id = a.pull_id AND b.request_url = a.link
),
walks(page_id, hop) AS (
    SELECT page_id, 0 FROM linked WHERE is_first
    UNION
    SELECT target, hop + 1 FROM walks JOIN linked USING (page_id) WHERE target IS NOT NULL AND hop < pull_pages
),
hops AS (SELECT page_id, min(hop) AS hop FROM walks GROUP BY page_id)
SELECT p.page_id, pull_id, own.hop,
       CASE WHEN link IS NULL THEN 'end' WHEN target IS NULL THEN 'broken'
            WHEN next.hop <= own.hop THEN 'back' ELSE 'next' END AS link_state
FROM linked p LEFT JOIN hops own ON own.page_id = p.page_id LEFT JOIN hops next ON next.page_id = p.target
"""
