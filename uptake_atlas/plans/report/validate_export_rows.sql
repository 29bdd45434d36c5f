WITH checked AS (
    SELECT *, regexp_extract(stage, '[0-9]+') AS digits, ltrim(regexp_extract(stage, '[0-9]+'), '0') AS number,
           row_number() OVER (
               PARTITION BY file_name, name, project_name, stage, interest, why_important ORDER BY row_seq
           ) AS copy_no
    FROM portfolio_exports
)
SELECT row_seq, 'no_name' AS rule, file_name FROM checked WHERE name IS NULL OR replace(name, ' ', '') = ''
UNION ALL
SELECT row_seq, 'no_project', file_name FROM checked WHERE project_name IS NULL OR replace(project_name, ' ', '') = ''
UNION ALL
SELECT row_seq, 'stage_unreadable', file_name FROM checked WHERE digits = ''
UNION ALL
SELECT row_seq, 'stage_out_of_range', file_name FROM checked WHERE length(number) > 1 OR number > '7'
UNION ALL
SELECT row_seq, 'decision_unclear', file_name FROM checked
WHERE number = '3' AND (interest IS NULL OR contains(interest, ' Yes - ') = contains(interest, 'Decision No'))
UNION ALL
SELECT row_seq, 'repeat', file_name FROM checked WHERE copy_no > 1
