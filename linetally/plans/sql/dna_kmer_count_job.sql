-- Every overlapping 2-, 3- and 4-character substring of each line, as is.
SELECT substr(line, p, k) AS kmer, count(*) AS n
FROM (
  SELECT line, k, unnest(range(1, length(line) - k + 2)) AS p
  FROM genome_lines, (VALUES (2), (3), (4)) AS ks(k)
  WHERE length(line) >= k
)
GROUP BY 1
