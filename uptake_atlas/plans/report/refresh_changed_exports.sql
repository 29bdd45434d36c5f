SELECT file_name, make_timestamp(epoch_us(exported_at)) AS exported_at, row_seq,
       replace(file_name, '.csv', '') AS portfolio, name,
       replace(file_name, '.csv', '') || ' - ' || project_name AS project_name, stage, interest, why_important
FROM (
    SELECT file_name, exported_at, name, project_name, stage, interest, why_important, min(row_seq) AS row_seq
    FROM (SELECT * FROM export_history QUALIFY exported_at = max(exported_at) OVER (PARTITION BY file_name))
    GROUP BY ALL
)
