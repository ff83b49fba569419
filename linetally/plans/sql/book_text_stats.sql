-- Per book: lines, blank lines, words, long words, distinct numeronyms, longest line.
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
), per_line AS (
  SELECT book_id, length(line) AS chars,
         list_filter(regexp_split_to_array(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')),
                                           '[ \t\n\r\f]+'), lambda x: x <> '') AS ws
  FROM book_lines
), stats AS (
  SELECT book_id, count(*) AS lines, count(*) FILTER (WHERE len(ws) = 0) AS blank_lines,
         sum(len(ws)) AS words, sum(len(list_filter(ws, lambda x: length(x) >= 3))) AS long_words,
         max(chars) AS max_line_chars
  FROM per_line
  GROUP BY book_id
), nyms AS (
  SELECT book_id, count(DISTINCT numeronym) AS d FROM long_words GROUP BY book_id
)
SELECT s.book_id, s.lines, s.blank_lines, CAST(s.words AS BIGINT) AS words,
       CAST(s.long_words AS BIGINT) AS long_words, coalesce(n.d, 0) AS distinct_numeronyms,
       CAST(s.max_line_chars AS INTEGER) AS max_line_chars
FROM stats s LEFT JOIN nyms n USING (book_id)
