-- Per cohort: total rpkm, provirus rpkm and share, detected provirus vOTUs.
SELECT s.cohort_type, CAST(SUM(f.rpkm) AS DECIMAL(22, 4)) AS total_rpkm,
       CAST(COALESCE(SUM(f.rpkm) FILTER (WHERE q.provirus), 0) AS DECIMAL(22, 4)) AS provirus_rpkm,
       CASE WHEN SUM(f.rpkm) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(f.rpkm) FILTER (WHERE q.provirus), 0) AS DOUBLE) / CAST(SUM(f.rpkm) AS DOUBLE)
       END AS share,
       CAST(COUNT(DISTINCT f.votu_id) FILTER (WHERE q.provirus AND f.rpkm > 0) AS BIGINT) AS n_provirus_votus
FROM fact_votu_metrics f
JOIN dim_samples s ON f.sample_id = s.sample_id
JOIN dim_quality_benchmarks q ON f.quality_id = q.quality_id
GROUP BY s.cohort_type
