-- Words per numeronym, total occurrences and the most frequent word (ties: smallest word).
WITH words AS (
  SELECT line_id, book_id,
         unnest(regexp_split_to_array(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')),
                                      '[ \t\n\r\f]+')) AS word
  FROM book_lines
), long_words AS (
  SELECT line_id, book_id, word,
         left(word, 1) || CAST(length(word) - 2 AS VARCHAR) || right(word, 1) AS numeronym
  FROM words
  WHERE length(word) >= 3
), per_word AS (
  SELECT numeronym, word, count(*) AS n FROM long_words GROUP BY numeronym, word
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY numeronym ORDER BY n DESC, word) AS r FROM per_word
)
SELECT numeronym, count(*) AS n_words, CAST(sum(n) AS BIGINT) AS n,
       max(CASE WHEN r = 1 THEN word END) AS top_word, max(CASE WHEN r = 1 THEN n END) AS top_n
FROM ranked
GROUP BY numeronym
