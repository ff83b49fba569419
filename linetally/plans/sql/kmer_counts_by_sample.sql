-- 2-, 3- and 4-mer counts per sample.
WITH kmers AS (
  SELECT sample, substr(line, p, k) AS kmer, k
  FROM (
    SELECT sample, line, k, unnest(range(1, length(line) - k + 2)) AS p
    FROM genome_lines, (VALUES (2), (3), (4)) AS ks(k)
    WHERE length(line) >= k
  )
)
SELECT sample, kmer, count(*) AS n FROM kmers GROUP BY sample, kmer
