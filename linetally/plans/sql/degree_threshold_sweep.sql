-- Kept edges, vertices, total and mean degree for thresholds 0.1 to 0.9.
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
), ts AS (
  SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold
), per_t AS (
  SELECT t.threshold,
         (SELECT count(*) FROM edges e WHERE NOT isnan(e.prob) AND e.prob >= t.threshold) AS edges,
         (SELECT count(DISTINCT v) FROM (SELECT unnest([src, dst]) AS v FROM edges e
                                         WHERE NOT isnan(e.prob) AND e.prob >= t.threshold)) AS vertices,
         (SELECT coalesce(2 * sum(prob), 0.0) FROM edges e WHERE NOT isnan(e.prob) AND e.prob >= t.threshold) AS total_degree
  FROM ts t
)
SELECT threshold, edges, vertices, total_degree, CASE WHEN vertices > 0 THEN total_degree / vertices END AS mean_degree
FROM per_t
