-- Per book, file and sample: rows, distinct lines, missing and late load times, first and last load.
WITH rows AS (
  SELECT 'book_lines' AS source, CAST(book_id AS VARCHAR) AS unit, line_id, loaded_at FROM book_lines
  UNION ALL SELECT 'movie_rows', file_name, line_id, loaded_at FROM movie_rows
  UNION ALL SELECT 'genome_lines', sample, line_id, loaded_at FROM genome_lines
  UNION ALL SELECT 'edge_lines', file_name, line_id, loaded_at FROM edge_lines
), firsts AS (
  SELECT source, unit, min(epoch_us(loaded_at)) AS first_us FROM rows GROUP BY source, unit
)
SELECT r.source, r.unit, count(*) AS rows, count(DISTINCT r.line_id) AS distinct_lines,
       count(*) FILTER (WHERE r.loaded_at IS NULL) AS null_loaded,
       count(*) FILTER (WHERE epoch_us(r.loaded_at) > f.first_us + 86400000000) AS late,
       make_timestamp(epoch_us(min(r.loaded_at))) AS first_loaded, make_timestamp(epoch_us(max(r.loaded_at))) AS last_loaded
FROM rows r JOIN firsts f USING (source, unit)
GROUP BY r.source, r.unit
