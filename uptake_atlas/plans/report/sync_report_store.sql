-- uses: refresh_changed_exports, combined_report
WITH earlier AS (
    SELECT DISTINCT portfolio, name, project_name, stage, interest, why_important FROM refresh_changed_exports
), later AS (
    SELECT portfolio, name, project_name, stage, interest, why_important FROM combined_report
    UNION ALL
    FROM earlier WHERE NOT EXISTS (FROM combined_report)
), counted AS (
    SELECT portfolio, count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
           count(*) FILTER (side = 'kept') AS rows_kept
    FROM (
        SELECT portfolio, 'before' AS side FROM earlier
        UNION ALL SELECT portfolio, 'after' FROM later
        UNION ALL SELECT portfolio, 'kept' FROM (FROM earlier INTERSECT FROM later)
    )
    GROUP BY portfolio
)
SELECT portfolio,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'replaced' END AS action,
       rows_before, rows_after, rows_kept
FROM counted
