-- uses: recode_values
SELECT * FROM recode_values WHERE area_name IN (SELECT name FROM ics_locations)
