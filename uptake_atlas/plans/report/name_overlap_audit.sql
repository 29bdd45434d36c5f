-- uses: selectable_values
SELECT kind, s.value AS shorter, l.value AS longer, l.row_count AS claimed_rows
FROM selectable_values s JOIN selectable_values l USING (kind)
WHERE s.value <> '' AND s.value <> l.value
  AND CASE WHEN kind = 'portfolio' THEN starts_with(l.value, s.value) ELSE contains(l.value, s.value) END
