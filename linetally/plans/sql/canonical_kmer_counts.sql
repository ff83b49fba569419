-- Cleaned 2-, 3- and 4-mer counts, each k-mer merged with its reverse complement.
WITH seq AS (
  SELECT regexp_replace(upper(line), '\r$', '') AS s
  FROM genome_lines
  WHERE NOT starts_with(line, '>')
), kmers AS (
  SELECT substr(s, p, k) AS kmer
  FROM (
    SELECT s, k, unnest(range(1, length(s) - k + 2)) AS p
    FROM seq, (VALUES (2), (3), (4)) AS ks(k)
    WHERE length(s) >= k
  )
)
SELECT least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA'))) AS kmer, count(*) AS n
FROM kmers
WHERE regexp_full_match(kmer, '[ACGT]+')
GROUP BY 1
