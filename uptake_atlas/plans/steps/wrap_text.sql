SELECT row_seq, coalesce(array_to_string(regexp_extract_all(why_important, '[^\n]{50}'), '<br>'), '') AS wrapped
FROM portfolio_exports
