-- vOTUs per topology and genome type from the classification documents (last key wins).
WITH docs AS (
    SELECT genome_type, CAST(raw_genomad_annotations AS JSON) AS doc
    FROM dim_viral_taxonomy WHERE raw_genomad_annotations IS NOT NULL
), x AS (
    SELECT genome_type,
           (SELECT e.value ->> '$' FROM json_each(d.doc) e WHERE e.key = 'topology' ORDER BY e.id DESC LIMIT 1)
               AS topology,
           (SELECT e.value FROM json_each(d.doc) e WHERE e.key = 'classification' ORDER BY e.id DESC LIMIT 1)
               AS classification
    FROM docs d
), y AS (
    SELECT genome_type, topology,
           CAST((SELECT e.value ->> '$' FROM json_each(x.classification) e WHERE e.key = 'fdr'
                 ORDER BY e.id DESC LIMIT 1) AS DOUBLE) AS fdr
    FROM x
)
SELECT topology, genome_type, CAST(COUNT(*) AS BIGINT) AS n_votus, CAST(COUNT(fdr) AS BIGINT) AS n_with_fdr,
       MIN(fdr) AS min_fdr, MAX(fdr) AS max_fdr
FROM y GROUP BY topology, genome_type
