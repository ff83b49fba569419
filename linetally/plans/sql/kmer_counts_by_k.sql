-- 2-, 3- and 4-mer counts with each k-mer's share of its length.
WITH kmers AS (
  SELECT substr(line, p, k) AS kmer, k
  FROM (
    SELECT line, k, unnest(range(1, length(line) - k + 2)) AS p
    FROM genome_lines, (VALUES (2), (3), (4)) AS ks(k)
    WHERE length(line) >= k
  )
)
SELECT CAST(k AS INTEGER) AS k, kmer, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY k) AS share
FROM kmers
GROUP BY k, kmer
