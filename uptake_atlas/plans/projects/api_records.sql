WITH pages AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM api_responses WHERE status = 200
), good AS MATERIALIZED (
    SELECT *, json_extract(page, '$.value[*]') AS records
    FROM pages
    WHERE json_type(page, '$."@odata.context"') = 'VARCHAR' AND json_type(page, '$.value') = 'ARRAY'
)
SELECT entity, make_timestamp(epoch_us(fetched_at)) AS fetched_at, response_id, record_no, context,
       try_cast(record ->> 'ProjectID' AS BIGINT) AS project_id, record ->> 'ProjectCode' AS project_code,
       record ->> 'ProjectName' AS project_name, record ->> 'Note' AS note
FROM (
    SELECT entity, fetched_at, response_id, page ->> '$."@odata.context"' AS context,
           generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM good
)
