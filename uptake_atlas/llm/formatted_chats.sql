WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
), pieces AS (
    SELECT conv_id, role, md5(md5(role) || text) AS digest,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, md5(md5(role) || text)) - 1 AS place,
           '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10) AS header,
           header || regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' || chr(10) AS piece
    FROM turns
), trails AS MATERIALIZED (
    SELECT min(conv_id) AS conv_id, trail, n_turns, count(*) AS n_copies
    FROM (SELECT conv_id, string_agg(digest ORDER BY place) AS trail, count(*) AS n_turns FROM pieces GROUP BY conv_id)
    GROUP BY trail, n_turns
), maximal AS (
    SELECT * FROM trails a ANTI JOIN trails b ON b.n_turns > a.n_turns AND starts_with(b.trail, a.trail)
), placed AS (
    SELECT *, place // 1024 AS part,
           (sum(length(piece)) OVER (PARTITION BY conv_id, place // 1024 ORDER BY place))::BIGINT AS ending
    FROM pieces JOIN maximal USING (conv_id)
)
SELECT conv_id, part, n_turns, n_copies, string_agg(piece, '' ORDER BY place) AS text,
       coalesce(list({'start': ending - length(piece) + length(header), 'end': ending - 1} ORDER BY place)
                FILTER (role = 'assistant'), []) AS trained_spans
FROM placed GROUP BY conv_id, part, n_turns, n_copies
