-- Numeronyms seen at least 10 times: delete all but ASCII letters and the six
-- whitespace characters, lower-case, split at space/tab/LF/CR/FF runs.
SELECT left(w, 1) || CAST(length(w) - 2 AS VARCHAR) || right(w, 1) AS numeronym,
       count(*) AS n
FROM (
  SELECT unnest(regexp_split_to_array(
           lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')),
           '[ \t\n\r\f]+')) AS w
  FROM book_lines
)
WHERE length(w) >= 3
GROUP BY 1
HAVING count(*) >= 10
