-- Movies rated strictly above 8.0 per year_genre.  The rating must be a
-- number (optional sign, digits with optional point and exponent, NaN or
-- Infinity); NaN is never above 8.0.  Genres keep empty names; a field made
-- only of commas has no genre.
WITH body AS (
  SELECT CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
              THEN '"' || line ELSE line END AS padded
  FROM movie_rows
  WHERE NOT starts_with(line, 'imdbID')
), fields AS (
  SELECT regexp_extract_all(padded, '(?:[^,"]+|"[^"]*")+') AS f FROM body
), typed AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
         replace(f[5], '"', '') AS g,
         regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r
  FROM fields
  WHERE len(f) >= 9
), rated AS (
  SELECT year, g, regexp_replace(g, ',+$', '') AS stripped, TRY_CAST(r AS DOUBLE) AS rating
  FROM typed
  WHERE regexp_full_match(r, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
), genres AS (
  SELECT year,
         regexp_replace(unnest(CASE WHEN stripped = '' AND g <> '' THEN []::VARCHAR[]
                                    ELSE string_split(stripped, ',') END),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
  FROM rated
  WHERE NOT isnan(rating) AND rating > 8.0
)
SELECT year || '_' || genre AS year_genre, count(*) AS n
FROM genres
GROUP BY 1
