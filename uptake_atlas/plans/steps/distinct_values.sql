-- uses: selectable_values
SELECT * FROM selectable_values
