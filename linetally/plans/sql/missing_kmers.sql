-- ACGT strings of length 2 to 4 that never occur as they are.
WITH kmers AS (
  SELECT substr(line, p, k) AS kmer, k
  FROM (
    SELECT line, k, unnest(range(1, length(line) - k + 2)) AS p
    FROM genome_lines, (VALUES (2), (3), (4)) AS ks(k)
    WHERE length(line) >= k
  )
), bases AS (SELECT unnest(['A', 'C', 'G', 'T']) AS b),
candidates AS (
  SELECT 2 AS k, a.b || c.b AS kmer FROM bases a, bases c
  UNION ALL SELECT 3, a.b || c.b || d.b FROM bases a, bases c, bases d
  UNION ALL SELECT 4, a.b || c.b || d.b || e.b FROM bases a, bases c, bases d, bases e
)
SELECT k, kmer FROM candidates WHERE kmer NOT IN (SELECT kmer FROM kmers)
