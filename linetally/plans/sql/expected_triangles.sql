-- Triangles through each vertex and the sum of their probabilities.
WITH fields AS (
  SELECT string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f FROM edge_lines
), edges AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS src, TRY_CAST(f[2] AS INTEGER) AS dst, TRY_CAST(f[3] AS DOUBLE) AS prob
  FROM fields
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
), once AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, max(prob) AS p
  FROM edges
  WHERE src <> dst AND prob BETWEEN 0.5 AND 1
  GROUP BY ALL
), triangles AS (
  SELECT [x.a, x.b, y.b] AS corners, x.p * y.p * z.p AS chance
  FROM once x JOIN once y ON x.b = y.a JOIN once z ON z.a = x.a AND z.b = y.b
), corners AS (
  SELECT unnest(corners) AS vertex, chance FROM triangles
)
SELECT vertex, count(*) AS triangles, sum(chance) AS expected FROM corners GROUP BY vertex
