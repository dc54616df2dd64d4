"""DuckDB SQL fragments shared by the quarterly regional tables."""

REGION_WINDOW = "WINDOW w AS (PARTITION BY economy_id, region_name ORDER BY quarter)"


def join_economy_totals_sql(means_sql: str) -> str:
    """Build a query over ``means_sql`` joining each region's row (``own``) to its economy's (``total``) by quarter."""
    return f"""
    WITH means AS ({means_sql}),
    own AS (SELECT * FROM means WHERE region_name <> 'Total All Regional Councils'),
    total AS (SELECT * EXCLUDE (region_name) FROM means WHERE region_name = 'Total All Regional Councils'),
    quarters AS (
        SELECT economy_id, region_name, quarter FROM own
        UNION
        SELECT economy_id, region_name, quarter
        FROM (SELECT DISTINCT economy_id, region_name FROM own) JOIN total USING (economy_id)
    )
    SELECT economy_id, region_name, quarter, own, total
    FROM quarters LEFT JOIN own USING (economy_id, region_name, quarter) LEFT JOIN total USING (economy_id, quarter)
    """
