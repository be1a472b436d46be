-- The 25 vOTUs with the highest rpkm summed over all samples.
SELECT t.contig_id, CAST(SUM(f.rpkm) AS DECIMAL(22, 4)) AS total_rpkm,
       CAST(COUNT(*) FILTER (WHERE f.rpkm > 0) AS BIGINT) AS n_samples
FROM fact_votu_metrics f JOIN dim_viral_taxonomy t ON f.votu_id = t.votu_id
GROUP BY t.contig_id
ORDER BY total_rpkm DESC, t.contig_id
LIMIT 25
