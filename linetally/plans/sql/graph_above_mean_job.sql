-- Vertices whose expected degree (threshold 0.5) is strictly above the mean.
WITH fields AS (
  SELECT string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM edge_lines
), edges AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS src, TRY_CAST(f[2] AS INTEGER) AS dst, TRY_CAST(f[3] AS DOUBLE) AS prob
  FROM fields
  WHERE len(f) >= 3
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
), degrees AS (
  SELECT vertex, sum(prob) AS degree
  FROM (SELECT unnest([src, dst]) AS vertex, prob FROM edges WHERE NOT isnan(prob) AND prob >= 0.5)
  GROUP BY 1
)
SELECT vertex, degree FROM degrees WHERE degree > (SELECT avg(degree) FROM degrees)
