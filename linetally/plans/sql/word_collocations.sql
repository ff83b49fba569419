-- Pairs of neighbouring words seen ten times or more, over the number expected by chance.
WITH lines AS (
  SELECT list_filter(regexp_split_to_array(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[ \t\n\r\f]+'),
                     lambda w: w <> '') AS words
  FROM book_lines
), places AS (
  SELECT words, unnest(range(1, len(words))) AS i FROM lines
), counts AS (
  SELECT words[i] AS first_word, words[i + 1] AS second_word, count(*) AS n FROM places GROUP BY ALL
), sums AS (
  SELECT *, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b, sum(n) OVER () AS t
  FROM counts
)
SELECT first_word, second_word, n, CAST(n AS DOUBLE) * t / (CAST(a AS DOUBLE) * b) AS lift FROM sums WHERE n >= 10
