-- uses: organisation_view
SELECT * FROM organisation_view WHERE name = 'ICS: Cambridge and Peterborough'
