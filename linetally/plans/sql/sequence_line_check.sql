-- Lines that are empty or hold a character other than A, C, G, T, with the kind.
SELECT line_id, sample,
       CASE WHEN length(line) = 0 THEN 'empty'
            WHEN starts_with(line, '>') THEN 'header'
            WHEN regexp_matches(line, '[acgtn]') THEN 'masked'
            WHEN contains(line, 'N') THEN 'gap'
            WHEN regexp_matches(line, '[^\P{L}ACGTN]') THEN 'ambiguous'
            ELSE 'other' END AS kind,
       CAST(length(regexp_replace(line, '[ACGT]', '', 'g')) AS INTEGER) AS n_other
FROM genome_lines
WHERE length(line) = 0 OR regexp_matches(line, '[^ACGT]')
