-- uses: region_features, join_org_counts
SELECT name, project_count, l.longitude, l.latitude
FROM region_features JOIN join_org_counts USING (name) JOIN ics_locations l USING (name)
