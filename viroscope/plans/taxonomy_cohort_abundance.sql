-- Per lineage and cohort: detected vOTUs, summed rpkm and share of the cohort's rpkm.
WITH j AS (
    SELECT t.predicted_taxonomy, s.cohort_type, f.votu_id, f.rpkm
    FROM fact_votu_metrics f
    JOIN dim_samples s ON f.sample_id = s.sample_id
    JOIN dim_viral_taxonomy t ON f.votu_id = t.votu_id
), c AS (SELECT cohort_type, SUM(rpkm) AS cohort_rpkm FROM j GROUP BY cohort_type)
SELECT j.predicted_taxonomy, j.cohort_type,
       CAST(COUNT(DISTINCT j.votu_id) FILTER (WHERE j.rpkm > 0) AS BIGINT) AS n_votus,
       CAST(SUM(j.rpkm) AS DECIMAL(22, 4)) AS total_rpkm,
       CASE WHEN MAX(c.cohort_rpkm) = 0 THEN NULL
            ELSE CAST(SUM(j.rpkm) AS DOUBLE) / CAST(MAX(c.cohort_rpkm) AS DOUBLE) END AS share
FROM j JOIN c ON j.cohort_type = c.cohort_type
GROUP BY j.predicted_taxonomy, j.cohort_type
