"""viroscope: a Spark warehouse and analysis library for comparative viromics.

It loads the tab-separated output of a viral metagenomics pipeline (sample
manifests, vOTU quality and taxonomy summaries, per-sample read coverage and
gene annotations) into a validated star schema on Parquet, and answers the
questions asked of it: which viruses dominate each cohort, which are exclusive
to or enriched in one cohort, which genomes are of high quality and which gene
functions they carry.
"""

__version__ = "0.1.0"
