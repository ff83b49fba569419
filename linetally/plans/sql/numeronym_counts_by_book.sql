-- Numeronym occurrences per book.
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
)
SELECT book_id, numeronym, count(*) AS n FROM long_words GROUP BY book_id, numeronym
