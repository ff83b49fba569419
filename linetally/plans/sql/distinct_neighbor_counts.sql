-- Distinct neighbours, kept edge rows and degree per vertex.
WITH fields AS (
  SELECT line_id, file_name, line_no, line, loaded_at,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM edge_lines
), checked AS (
  SELECT *,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'bad_src'
              WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'bad_dst'
              WHEN NOT regexp_full_match(f[3], '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN 'bad_prob'
         END AS reason
  FROM fields
), edges AS (
  SELECT line_id, file_name, loaded_at, TRY_CAST(f[1] AS INTEGER) AS src, TRY_CAST(f[2] AS INTEGER) AS dst,
         TRY_CAST(f[3] AS DOUBLE) AS prob
  FROM checked
  WHERE reason IS NULL
), kept AS (
  SELECT * FROM edges WHERE NOT isnan(prob) AND prob >= 0.5
), degrees AS (
  SELECT vertex, sum(prob) AS degree
  FROM (SELECT unnest([src, dst]) AS vertex, prob FROM kept)
  GROUP BY vertex
), touches AS (
  SELECT src AS vertex, dst AS nbr, prob FROM kept
  UNION ALL SELECT dst, src, prob FROM kept WHERE src <> dst
)
SELECT t.vertex, count(DISTINCT t.nbr) AS neighbors, count(*) AS kept_edges, any_value(d.degree) AS degree
FROM touches t JOIN degrees d USING (vertex)
GROUP BY t.vertex
