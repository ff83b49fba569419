-- Numeronyms seen at least 10 times, each delivered line counted once.
WITH once AS (SELECT DISTINCT line_id, 0 AS book_id, line FROM book_lines),
words AS (
  SELECT line_id, book_id,
         unnest(regexp_split_to_array(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')),
                                      '[ \t\n\r\f]+')) AS word
  FROM once
), long_words AS (
  SELECT line_id, book_id, word,
         left(word, 1) || CAST(length(word) - 2 AS VARCHAR) || right(word, 1) AS numeronym
  FROM words
  WHERE length(word) >= 3
)
SELECT numeronym, count(*) AS n FROM long_words GROUP BY numeronym HAVING count(*) >= 10
