-- Cleaned 2-, 3- and 4-mer counts per sample: headers skipped, upper-cased, ACGT only.
WITH seq AS (
  SELECT sample, regexp_replace(upper(line), '\r$', '') AS s
  FROM genome_lines
  WHERE NOT starts_with(line, '>')
), kmers AS (
  SELECT sample, substr(s, p, k) AS kmer
  FROM (
    SELECT sample, s, k, unnest(range(1, length(s) - k + 2)) AS p
    FROM seq, (VALUES (2), (3), (4)) AS ks(k)
    WHERE length(s) >= k
  )
)
SELECT sample, kmer, count(*) AS n
FROM kmers
WHERE regexp_full_match(kmer, '[ACGT]+')
GROUP BY sample, kmer
