-- Topology text and classification fdr of every non-null classification document;
-- a key given twice takes its last value.
WITH docs AS (
    SELECT contig_id, virus_score, genome_type, host_type, predicted_taxonomy,
           CAST(raw_genomad_annotations AS JSON) AS doc
    FROM dim_viral_taxonomy
    WHERE raw_genomad_annotations IS NOT NULL
), cls AS (
    SELECT d.*,
           (SELECT e.value ->> '$' FROM json_each(d.doc) e WHERE e.key = 'topology'
            ORDER BY e.id DESC LIMIT 1) AS topology,
           (SELECT e.value FROM json_each(d.doc) e WHERE e.key = 'classification'
            ORDER BY e.id DESC LIMIT 1) AS classification
    FROM docs d
)
SELECT contig_id, virus_score, genome_type, host_type, predicted_taxonomy, topology,
       CAST((SELECT e.value ->> '$' FROM json_each(c.classification) e WHERE e.key = 'fdr'
             ORDER BY e.id DESC LIMIT 1) AS DOUBLE) AS fdr
FROM cls c
