-- uses: prepared_report
SELECT l.*, (
    SELECT coalesce(replace(string_agg(project_name, '<br>' ORDER BY portfolio, row_seq), chr(10), '<br>'), '')
    FROM prepared_report r
    WHERE try(regexp_matches(r.name, l.name))
) AS projects
FROM ics_locations l
