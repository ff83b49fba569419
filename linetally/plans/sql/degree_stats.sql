-- Sum, count, exact and truncated mean of the degrees, and vertices above each.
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
), totals AS (
  SELECT sum(degree) AS total, count(*) AS n FROM degrees
), means AS (
  SELECT total, n, CASE WHEN n > 0 THEN total / n END AS mean,
         CASE WHEN n > 0 THEN trunc(total * 1000.0) / 1000.0 / n END AS mean_t
  FROM totals
)
SELECT coalesce(m.total, 0.0) AS total_degree, m.n AS n_vertices, m.mean AS mean_degree, m.mean_t AS mean_truncated,
       (SELECT count(*) FROM degrees WHERE degree > m.mean) AS n_above,
       (SELECT count(*) FROM degrees WHERE degree > m.mean_t) AS n_above_truncated
FROM means m
