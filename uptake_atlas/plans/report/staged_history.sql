SELECT replace(file_name, '.csv', '') AS portfolio, replace(name, 'STP: ', 'ICS: ') AS name, project_name,
       make_timestamp(epoch_us(exported_at)) AS exported_at, make_timestamp(epoch_us(received_at)) AS received_at,
       coalesce(try_cast(regexp_extract(stage, '[0-9]+') AS INTEGER), 0) AS stage_number
FROM export_history
WHERE name IS NOT NULL AND project_name IS NOT NULL
