"""Where genes lie on their contig: overlaps, and stretches of hallmark genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viroscope.sources.tables import Warehouse

BIN = 2048                  # positions; most genes of a virus lie in one or two bins


def overlapping_genes(wh: Warehouse) -> DataFrame:
    """Pairs of genes of a contig that have positions in common.

    Repeats of a gene, as reloads leave them, count once.  Genes meet in the bins of positions that they cover; a pair
    counts in the bin where its overlap starts, so it comes out once however many bins it shares.
    """
    genes = wh.genes.filter("gene_start <= gene_end").groupBy("contig_id", "viral_gene_id").agg(
        F.min_by(F.struct("gene_id", "gene_start", "gene_end", "strand"), "gene_id").alias("g"))
    binned = genes.select("contig_id", "g", F.explode(F.sequence(
        F.floor(F.col("g.gene_start") / BIN), F.floor(F.col("g.gene_end") / BIN))).alias("bin"))
    a, b = (binned.select("contig_id", "bin", F.col("g").alias(name)) for name in ("a", "b"))
    start = F.greatest("a.gene_start", "b.gene_start")
    length = F.least("a.gene_end", "b.gene_end") - start + 1
    inside = F.least(F.col("a.gene_end") - F.col("a.gene_start"), F.col("b.gene_end") - F.col("b.gene_start")) + 1
    return a.join(b, ["contig_id", "bin"]).filter(F.col("a.gene_id") < F.col("b.gene_id")).filter(
        (length > 0) & (F.floor(start / BIN) == F.col("bin"))).select(
        "contig_id", F.col("a.gene_id").alias("gene_a"), F.col("b.gene_id").alias("gene_b"), length.alias("overlap_bp"),
        (length == inside).alias("contained"), (F.col("a.strand") == F.col("b.strand")).alias("same_strand"))


def hallmark_gene_runs(wh: Warehouse) -> DataFrame:
    """Longest stretches of consecutive hallmark genes on each contig.

    Within a stretch the gene number less the hallmark's place among the contig's hallmarks stays the same.
    """
    places = wh.genes.filter("virus_hallmark = 'Virus_hallmark' and gene_number is not null").groupBy(
        "contig_id", "gene_number").agg(F.min("gene_start").alias("start_bp"), F.max("gene_end").alias("end_bp"),
                                        F.collect_set("genomad_annotation").alias("functions"))
    place = F.row_number().over(Window.partitionBy("contig_id").orderBy("gene_number"))
    runs = places.withColumn("stretch", F.col("gene_number") - place).groupBy("contig_id", "stretch").agg(
        F.min("gene_number").alias("first_gene"), F.max("gene_number").alias("last_gene"),
        F.min("start_bp").alias("start_bp"), F.max("end_bp").alias("end_bp"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("functions")))).alias("functions"))
    return runs.select("contig_id", "first_gene", "last_gene", (F.col("last_gene") - F.col("first_gene") + 1).alias("n_genes"),
                       "start_bp", "end_bp", F.when(F.size("functions") > 0, F.array_join("functions", "; ")).alias("functions"))
