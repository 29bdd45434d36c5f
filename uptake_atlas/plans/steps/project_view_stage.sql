-- uses: prepared_report
SELECT stage_number, interest, view_stage, count(*) AS row_count FROM prepared_report GROUP BY ALL
