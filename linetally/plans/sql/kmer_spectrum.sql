-- Number of different 21-mers per number of occurrences, both strands together.
WITH seq AS (
  SELECT upper(line) AS s FROM genome_lines WHERE NOT starts_with(line, '>')
), kmers AS (
  SELECT substr(s, p, 21) AS kmer FROM (SELECT s, unnest(range(1, length(s) - 19)) AS p FROM seq)
), counts AS (
  SELECT least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA'))) AS kmer, count(*) AS n
  FROM kmers
  WHERE regexp_full_match(kmer, '[ACGT]{21}')
  GROUP BY ALL
)
SELECT n AS occurrences, count(*) AS kmers FROM counts GROUP BY n
