-- Total runtime per country.  Fields are the non-empty runs of unquoted
-- text and quoted sections; a line with an odd number of quotes is matched
-- with one quote added in front (which only changes field 0).
WITH body AS (
  SELECT CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
              THEN '"' || line ELSE line END AS padded
  FROM movie_rows
  WHERE NOT starts_with(line, 'imdbID')
), fields AS (
  SELECT regexp_extract_all(padded, '(?:[^,"]+|"[^"]*")+') AS f FROM body
), entries AS (
  SELECT TRY_CAST(regexp_replace(f[4], '[^0-9]', '', 'g') AS BIGINT) AS runtime,
         regexp_replace(unnest(string_split(replace(f[9], '"', ''), ',')),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
  FROM fields
  WHERE len(f) >= 9
)
SELECT country, CAST(sum(runtime) AS BIGINT) AS total_runtime
FROM entries
WHERE runtime IS NOT NULL AND country <> ''
GROUP BY country
