-- Per vOTU and cohort: abundance statistics over the observed samples.
SELECT t.contig_id, s.cohort_type, CAST(COUNT(*) AS BIGINT) AS n_rows, AVG(CAST(f.rpkm AS DOUBLE)) AS mean_rpkm,
       MAX(f.rpkm) AS max_rpkm, CAST(SUM(f.raw_read_count) AS BIGINT) AS total_reads,
       AVG(CAST(f.covered_fraction AS DOUBLE)) AS mean_covered_fraction
FROM fact_votu_metrics f
JOIN dim_samples s ON f.sample_id = s.sample_id
JOIN dim_viral_taxonomy t ON f.votu_id = t.votu_id
GROUP BY t.contig_id, s.cohort_type
