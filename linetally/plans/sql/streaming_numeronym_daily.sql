-- Numeronym occurrences per UTC load day; rows without a load time left out.
WITH dated AS (
  SELECT line_id, DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER) AS book_id, line
  FROM book_lines WHERE loaded_at IS NOT NULL
),
words AS (
  SELECT line_id, book_id,
         unnest(regexp_split_to_array(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')),
                                      '[ \t\n\r\f]+')) AS word
  FROM dated
), long_words AS (
  SELECT line_id, book_id, word,
         left(word, 1) || CAST(length(word) - 2 AS VARCHAR) || right(word, 1) AS numeronym
  FROM words
  WHERE length(word) >= 3
)
SELECT book_id AS day, numeronym, count(*) AS n FROM long_words GROUP BY book_id, numeronym
