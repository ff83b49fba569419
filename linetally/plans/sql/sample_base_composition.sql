-- Per sample: base counts (any case), N, other characters, GC fraction.
WITH counts AS (
  SELECT sample,
         sum(length(line) - length(regexp_replace(line, '[Aa]', '', 'g'))) AS a,
         sum(length(line) - length(regexp_replace(line, '[Cc]', '', 'g'))) AS c,
         sum(length(line) - length(regexp_replace(line, '[Gg]', '', 'g'))) AS g,
         sum(length(line) - length(regexp_replace(line, '[Tt]', '', 'g'))) AS t,
         sum(length(line) - length(regexp_replace(line, '[Nn]', '', 'g'))) AS n,
         sum(length(line)) AS chars
  FROM genome_lines
  WHERE NOT starts_with(line, '>')
  GROUP BY sample
)
SELECT sample, CAST(a AS BIGINT) AS a, CAST(c AS BIGINT) AS c, CAST(g AS BIGINT) AS g, CAST(t AS BIGINT) AS t,
       CAST(n AS BIGINT) AS n, CAST(chars - a - c - g - t - n AS BIGINT) AS other,
       CASE WHEN a + c + g + t > 0 THEN CAST(c + g AS DOUBLE) / (a + c + g + t) END AS gc
FROM counts
