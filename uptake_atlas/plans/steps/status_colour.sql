-- uses: organisation_view
SELECT name, colour, count(*) AS bars FROM organisation_view GROUP BY ALL
