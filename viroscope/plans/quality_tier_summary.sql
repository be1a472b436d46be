-- Per quality tier: vOTUs, proviruses, mean completeness, detected vOTUs.
SELECT q.checkv_quality, CAST(COUNT(*) AS BIGINT) AS n_votus,
       CAST(COUNT(*) FILTER (WHERE q.provirus) AS BIGINT) AS n_provirus,
       AVG(CAST(q.completeness AS DOUBLE)) AS mean_completeness,
       CAST(COUNT(*) FILTER (WHERE q.quality_id IN (SELECT quality_id FROM fact_votu_metrics WHERE rpkm > 0))
            AS BIGINT) AS n_detected
FROM dim_quality_benchmarks q
GROUP BY q.checkv_quality
