-- Per sample: vOTUs with reads, total reads and rpkm, high-confidence detections.
SELECT s.sample_id, s.sample_name, s.cohort_type,
       CAST(COUNT(f.metric_id) FILTER (WHERE f.raw_read_count > 0) AS BIGINT) AS n_votus,
       CAST(COALESCE(SUM(f.raw_read_count), 0) AS BIGINT) AS total_reads,
       CAST(COALESCE(SUM(f.rpkm), 0) AS DECIMAL(22, 4)) AS total_rpkm,
       CAST(COUNT(f.metric_id) FILTER (WHERE f.raw_read_count > 0 AND q.checkv_quality IN
            ('Complete', 'High-quality', 'Medium-quality')) AS BIGINT) AS n_high_confidence
FROM dim_samples s
LEFT JOIN fact_votu_metrics f ON f.sample_id = s.sample_id
LEFT JOIN dim_quality_benchmarks q ON f.quality_id = q.quality_id
GROUP BY s.sample_id, s.sample_name, s.cohort_type
