-- 8-mer counts.
WITH kmers AS (
  SELECT substr(line, p, k) AS kmer, k
  FROM (
    SELECT line, k, unnest(range(1, length(line) - k + 2)) AS p
    FROM genome_lines, (VALUES (8)) AS ks(k)
    WHERE length(line) >= k
  )
)
SELECT kmer, count(*) AS n FROM kmers GROUP BY kmer
