-- vOTUs with resistance-like genes: quality, lineage and peak rpkm per cohort.
WITH g AS (
    SELECT contig_id, amr_annotation, COUNT(*) AS n_genes
    FROM dim_gene_annotations WHERE amr_annotation IS NOT NULL GROUP BY contig_id, amr_annotation
), m AS (
    SELECT f.votu_id,
           MAX(f.rpkm) FILTER (WHERE s.cohort_type = 'Neurodysbiosis_Cohort') AS nd,
           MAX(f.rpkm) FILTER (WHERE s.cohort_type = 'Neurotypical_Control') AS nt
    FROM fact_votu_metrics f JOIN dim_samples s ON f.sample_id = s.sample_id GROUP BY f.votu_id
)
SELECT g.contig_id, g.amr_annotation, CAST(g.n_genes AS BIGINT) AS n_genes, t.predicted_taxonomy,
       q.checkv_quality, m.nd AS max_rpkm_nd, m.nt AS max_rpkm_nt
FROM g JOIN dim_viral_taxonomy t ON g.contig_id = t.contig_id
LEFT JOIN dim_quality_benchmarks q ON g.contig_id = q.contig_id
LEFT JOIN m ON m.votu_id = t.votu_id
