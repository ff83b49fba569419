-- The ten words of each book with the highest count times log(books / books with the word).
WITH words AS (
  SELECT book_id,
         unnest(regexp_split_to_array(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[ \t\n\r\f]+')) AS word
  FROM book_lines
), counts AS (
  SELECT book_id, word, count(*) AS n FROM words WHERE length(word) >= 3 GROUP BY ALL
), spread AS (
  SELECT word, count(*) AS books FROM counts GROUP BY word
), scored AS (
  SELECT book_id, word, n, n * ln((SELECT count(DISTINCT book_id) FROM counts) / books) AS score
  FROM counts JOIN spread USING (word)
)
SELECT book_id, word, n, score, CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS INTEGER) AS rank
FROM scored
WHERE score > 0
QUALIFY rank <= 10
