-- uses: join_ics_attributes
SELECT least(coalesce(max(project_count), 0), 8) AS top FROM join_ics_attributes
