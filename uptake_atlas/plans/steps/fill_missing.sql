-- uses: combined_report
SELECT row_seq, portfolio, name, project_name, coalesce(stage, 'Not Available') AS stage,
       coalesce(interest, 'Not Available') AS interest, coalesce(why_important, '') AS why_important
FROM combined_report
