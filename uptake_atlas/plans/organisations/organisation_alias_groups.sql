WITH RECURSIVE names AS MATERIALIZED (
    SELECT name, lower(regexp_replace(replace(name, 'STP: ', 'ICS: '), '[^A-Za-z0-9]', '', 'g')) AS form,
           bool_or(is_listed) AS listed, count(*) FILTER (NOT is_listed) AS export_rows
    FROM (SELECT name, true AS is_listed FROM organisations UNION ALL SELECT name, false FROM portfolio_exports)
    WHERE name IS NOT NULL
    GROUP BY name
), links AS MATERIALIZED (
    SELECT a.name AS a, b.name AS b FROM names a JOIN names b USING (form) WHERE form <> ''
    UNION
    -- One edit in twelve or more characters leaves the first five or the last five as they are.
    SELECT a.name, b.name
    FROM (SELECT *, unnest([left(form, 5), right(form, 5)]) AS tip FROM names WHERE length(form) >= 12) a
    JOIN (SELECT *, unnest([left(form, 5), right(form, 5)]) AS tip FROM names WHERE length(form) >= 12) b USING (tip)
    WHERE abs(length(a.form) - length(b.form)) <= 1 AND levenshtein(a.form, b.form) = 1
), reached (name, member) AS (
    SELECT name, name FROM names UNION SELECT name, b FROM reached JOIN links ON a = member
)
SELECT r.name, first(m.name ORDER BY m.listed DESC, m.export_rows DESC, m.name) AS canonical_name,
       count(*) AS group_size, own.listed
FROM reached r JOIN names m ON m.name = r.member JOIN names own ON own.name = r.name
GROUP BY r.name, own.listed
