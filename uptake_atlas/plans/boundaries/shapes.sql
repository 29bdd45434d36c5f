-- uses: parsed_boundaries
SELECT * FROM parsed_boundaries WHERE status = 'ok'
