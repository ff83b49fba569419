-- Whole sequence records: the lines from one '>' line to the next.
WITH lines AS (
  SELECT DISTINCT sample, line_no, line_id, regexp_replace(line, '\r$', '') AS line FROM genome_lines
), numbered AS (
  SELECT *, CAST(sum(CAST(starts_with(line, '>') AS INTEGER)) OVER (PARTITION BY sample ORDER BY line_no, line_id) AS BIGINT) AS record_no
  FROM lines
)
SELECT sample, record_no, max(substr(line, 2)) FILTER (starts_with(line, '>')) AS header,
       coalesce(string_agg(line, '' ORDER BY line_no, line_id) FILTER (NOT starts_with(line, '>')), '') AS sequence
FROM numbered
GROUP BY sample, record_no
