-- uses: rename_columns
SELECT * FROM rename_columns WHERE la_code NOT LIKE 'E09%'
