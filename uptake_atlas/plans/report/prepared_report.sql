-- uses: combined_report
SELECT *,
       CASE WHEN stage_number > 3 THEN stage_number + 1
            WHEN stage_number = 3 AND contains(interest, ' Yes - ') THEN 4
            ELSE stage_number END AS view_stage
FROM (
    SELECT row_seq,
           replace(portfolio, 'STP: ', 'ICS: ') AS portfolio,
           replace(name, 'STP: ', 'ICS: ') AS name,
           replace(project_name, 'STP: ', 'ICS: ') AS project_name,
           coalesce(replace(stage, 'STP: ', 'ICS: '), 'Not Available') AS stage,
           coalesce(replace(interest, 'STP: ', 'ICS: '), 'Not Available') AS interest,
           replace(why_important, 'STP: ', 'ICS: ') AS why_important,
           coalesce(try_cast(regexp_extract(stage, '[0-9]+') AS INTEGER), 0) AS stage_number
    FROM combined_report
)
