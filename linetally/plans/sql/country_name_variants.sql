-- Country spellings that differ only in case or surrounding white space.
WITH body AS (
  SELECT line_id, file_name, line, loaded_at,
         (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS odd
  FROM movie_rows
  WHERE NOT starts_with(line, 'imdbID')
), fields AS (
  SELECT *, regexp_extract_all(CASE WHEN odd THEN '"' || line ELSE line END, '(?:[^,"]+|"[^"]*")+') AS f
  FROM body
), parsed AS (
  SELECT line_id, file_name, line, loaded_at,
         CASE WHEN odd THEN substr(f[1], 2) ELSE f[1] END AS movie_id,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
         TRY_CAST(regexp_replace(f[4], '[^0-9]', '', 'g') AS BIGINT) AS runtime_min,
         replace(f[5], '"', '') AS g,
         regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
         list_filter(list_transform(string_split(replace(f[9], '"', ''), ','),
                                    lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                     lambda x: x <> '') AS countries
  FROM fields
  WHERE len(f) >= 9
), movies AS (
  SELECT line_id, file_name, line, loaded_at, movie_id, year, runtime_min,
         CASE WHEN regexp_replace(g, ',+$', '') = '' AND g <> '' THEN []::VARCHAR[]
              ELSE list_transform(string_split(regexp_replace(g, ',+$', ''), ','),
                                  lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS genres,
         CASE WHEN regexp_full_match(r, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(r AS DOUBLE) END AS rating,
         countries
  FROM parsed
), entries AS (
  SELECT unnest(countries) AS country FROM movies WHERE runtime_min IS NOT NULL
), keyed AS (
  SELECT lower(regexp_replace(country, '^[\x00-\x20\x{85}\p{Z}]+|[\x00-\x20\x{85}\p{Z}]+$', '', 'g')) AS name_key,
         country
  FROM entries
)
SELECT name_key, list_sort(list(DISTINCT country)) AS variants, count(*) AS entries
FROM keyed
GROUP BY name_key
HAVING count(DISTINCT country) >= 2
