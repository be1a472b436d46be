-- Groups of gene rows equal in every column but gene_id.
SELECT MIN(gene_id) AS kept_gene_id, viral_gene_id, contig_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM dim_gene_annotations
GROUP BY viral_gene_id, contig_id, gene_number, gene_start, gene_end, gene_length, strand, genomad_annotation,
         genomad_accession, genomad_score, genomad_evalue, gc_content, rbs_motif, genomad_marker, virus_hallmark,
         amr_annotation
HAVING COUNT(*) > 1
