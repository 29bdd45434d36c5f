-- uses: area_neighbours
SELECT unnest([code_a, code_b]) AS a, unnest([code_b, code_a]) AS b FROM area_neighbours WHERE layer = 'lsoa'
