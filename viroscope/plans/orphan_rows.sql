-- Fact and gene rows whose references point at no parent row.
SELECT 'fact_votu_metrics' AS table_name, metric_id AS row_id, 'sample_id' AS column_name,
       CAST(sample_id AS VARCHAR) AS value
FROM fact_votu_metrics WHERE sample_id IS NOT NULL AND sample_id NOT IN (SELECT sample_id FROM dim_samples)
UNION ALL
SELECT 'fact_votu_metrics', metric_id, 'votu_id', CAST(votu_id AS VARCHAR)
FROM fact_votu_metrics WHERE votu_id IS NOT NULL AND votu_id NOT IN (SELECT votu_id FROM dim_viral_taxonomy)
UNION ALL
SELECT 'fact_votu_metrics', metric_id, 'quality_id', CAST(quality_id AS VARCHAR)
FROM fact_votu_metrics
WHERE quality_id IS NOT NULL AND quality_id NOT IN (SELECT quality_id FROM dim_quality_benchmarks)
UNION ALL
SELECT 'dim_gene_annotations', gene_id, 'contig_id', contig_id
FROM dim_gene_annotations
WHERE contig_id IS NOT NULL AND contig_id NOT IN (SELECT contig_id FROM dim_viral_taxonomy)
