-- uses: join_org_counts, prepared_report
WITH patterns AS MATERIALIZED (
    SELECT DISTINCT name, regexp_matches(name, '[\\.^$|?*+()\[\]{}]') AS is_expression FROM join_org_counts
), reported AS MATERIALIZED (
    SELECT DISTINCT name AS report_name FROM prepared_report
)
SELECT name, report_name FROM patterns, reported WHERE NOT is_expression AND contains(report_name, name)
UNION ALL
SELECT name, report_name FROM patterns, reported WHERE is_expression AND try(regexp_matches(report_name, name))
