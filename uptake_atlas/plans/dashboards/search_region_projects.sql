-- uses: prepared_report
SELECT row_seq, name, project_name FROM prepared_report WHERE regexp_matches(name, '^ICS: |Trust (North|South)')
