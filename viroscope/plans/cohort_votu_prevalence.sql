-- Per vOTU and cohort: distinct detecting samples out of the cohort's samples.
WITH det AS (
    SELECT t.contig_id, s.cohort_type, COUNT(DISTINCT f.sample_id) AS n_detected
    FROM fact_votu_metrics f
    JOIN dim_samples s ON f.sample_id = s.sample_id
    JOIN dim_viral_taxonomy t ON f.votu_id = t.votu_id
    WHERE f.rpkm > 0
    GROUP BY t.contig_id, s.cohort_type
), size AS (
    SELECT cohort_type, COUNT(DISTINCT sample_id) AS n_samples FROM dim_samples GROUP BY cohort_type
)
SELECT d.contig_id, d.cohort_type, CAST(d.n_detected AS BIGINT) AS n_detected,
       CAST(z.n_samples AS BIGINT) AS n_samples, CAST(d.n_detected AS DOUBLE) / z.n_samples AS prevalence
FROM det d JOIN size z ON d.cohort_type = z.cohort_type
