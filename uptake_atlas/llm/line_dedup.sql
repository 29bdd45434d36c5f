WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(split) AS line, (generate_subscripts(split, 1) - 1)::INTEGER AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents)
), firsts AS MATERIALIZED (
    SELECT line, length(line) AS chars, chars // 3 AS third, min([doc_id, line_no]) AS place
    FROM lines WHERE regexp_matches(line, '[^ \t\r]') GROUP BY line
), echoes AS (
    SELECT a.line
    FROM (SELECT *, unnest(range(chars - 2, chars + 3)) AS other_chars FROM firsts WHERE chars >= 20) a
    JOIN firsts b ON b.chars = a.other_chars AND b.chars >= 20 AND b.place < a.place
    -- Two edits leave one third of a line whole, which spares most pairs the full distance.
    WHERE CASE WHEN contains(b.line, left(a.line, a.third)) OR contains(b.line, right(a.line, a.third))
                    OR contains(b.line, substr(a.line, a.third + 1, a.third))
               THEN list_transform(
                   -- The distance counts bytes, so other characters are first given ASCII codes that neither line uses.
                   [list_distinct(regexp_extract_all(a.line || b.line, '[^\x00-\x7F]')).array_to_string('')],
                   lambda wide: list_transform(
                       [[chr(code::INTEGER) FOR code IN range(1, 128) IF NOT contains(a.line || b.line, chr(code::INTEGER))].array_to_string('')],
                       lambda spare: levenshtein(translate(a.line, wide, spare), translate(b.line, wide, spare))
                   )[1]
               )[1] <= 2 END
), judged AS (
    SELECT doc_id, line_no, line, coalesce(place != [doc_id, line_no] OR line IN (FROM echoes), false) AS is_repeat
    FROM lines LEFT JOIN firsts USING (line)
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_repeat), '') END AS text,
       count(*) FILTER (is_repeat) AS n_removed,
       coalesce(list(line_no ORDER BY line_no) FILTER (is_repeat), []) AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
