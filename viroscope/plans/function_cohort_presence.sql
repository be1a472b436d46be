-- Per known function: carrying vOTUs detected in each cohort.
WITH carriers AS (
    SELECT DISTINCT g.genomad_annotation, g.contig_id, t.votu_id
    FROM dim_gene_annotations g JOIN dim_viral_taxonomy t ON g.contig_id = t.contig_id
    WHERE g.genomad_annotation NOT IN ('Unknown', 'NA', '')
), det AS (
    SELECT DISTINCT f.votu_id, s.cohort_type
    FROM fact_votu_metrics f JOIN dim_samples s ON f.sample_id = s.sample_id WHERE f.rpkm > 0
)
SELECT c.genomad_annotation,
       CAST(COUNT(DISTINCT c.contig_id) FILTER (WHERE d.cohort_type = 'Neurodysbiosis_Cohort') AS BIGINT) AS n_votus_nd,
       CAST(COUNT(DISTINCT c.contig_id) FILTER (WHERE d.cohort_type = 'Neurotypical_Control') AS BIGINT) AS n_votus_nt
FROM carriers c JOIN det d ON c.votu_id = d.votu_id
GROUP BY c.genomad_annotation
HAVING n_votus_nd + n_votus_nt > 0
