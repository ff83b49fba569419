-- Movies and runtime of each pair of countries that are listed together.
WITH body AS (
  SELECT row_number() OVER () AS id,
         CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
              THEN '"' || line ELSE line END AS padded
  FROM movie_rows
  WHERE NOT starts_with(line, 'imdbID')
), fields AS (
  SELECT id, regexp_extract_all(padded, '(?:[^,"]+|"[^"]*")+') AS f FROM body
), entries AS (
  SELECT DISTINCT id, TRY_CAST(regexp_replace(f[4], '[^0-9]', '', 'g') AS BIGINT) AS runtime,
         regexp_replace(unnest(string_split(replace(f[9], '"', ''), ',')),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
  FROM fields
  WHERE len(f) >= 9
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS movies, CAST(sum(a.runtime) AS BIGINT) AS total_runtime
FROM entries a JOIN entries b ON a.id = b.id AND a.country < b.country
WHERE a.runtime IS NOT NULL AND a.country <> ''
GROUP BY ALL
