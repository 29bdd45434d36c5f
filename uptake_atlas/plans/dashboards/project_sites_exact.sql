-- uses: prepared_report
SELECT row_seq, portfolio, project_name, r.name, latitude, longitude, interest, view_stage
FROM prepared_report r LEFT JOIN organisations o ON r.name = replace(o.name, 'STP: ', 'ICS: ')
WHERE r.name IS NOT NULL AND project_name IS NOT NULL
