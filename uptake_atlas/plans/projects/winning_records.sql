-- uses: api_records
SELECT *, min(fetched_at) OVER (PARTITION BY entity, project_id) AS first_fetched_at
FROM api_records
WHERE project_id IS NOT NULL
QUALIFY row_number()
           OVER (PARTITION BY entity, project_id ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
