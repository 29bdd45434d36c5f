SELECT row_seq, coalesce(array_to_string(cut, '<br>'), '') AS wrapped, len(cut) AS pieces
FROM (SELECT row_seq, regexp_extract_all(coalesce(why_important, ''), '[^\n]{1,50}') AS cut FROM portfolio_exports)
