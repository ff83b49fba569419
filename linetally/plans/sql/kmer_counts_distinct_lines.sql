-- 2-, 3- and 4-mer counts, each delivered line once.
WITH once AS (SELECT DISTINCT line_id, line FROM genome_lines),
kmers AS (
  SELECT substr(line, p, k) AS kmer, k
  FROM (
    SELECT line, k, unnest(range(1, length(line) - k + 2)) AS p
    FROM once, (VALUES (2), (3), (4)) AS ks(k)
    WHERE length(line) >= k
  )
)
SELECT kmer, count(*) AS n FROM kmers GROUP BY kmer
