"""What the schemaless classification documents hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viroscope.session import ensure_checkpoint_dir
from viroscope.sources.tables import Warehouse

DUPLICATES = "spark.sql.variant.allowDuplicateKeys"


def _valid(text: Column) -> Column:
    """Whether a text is one JSON value that a document column can store.

    The parser stops after the first value, so the text is also parsed inside an array and an object: only a
    comma can follow a value in both, and that gives the array a second element.  Escapes of the zero character and of
    half a surrogate pair are refused.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    escapes = F.regexp_replace(F.regexp_replace(text, r"\\\\", ""), r"(?i)\\ud[89ab][0-9a-f]{2}\\ud[c-f][0-9a-f]{2}", "")
    return (listed.isNotNull() & named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
            & ~escapes.rlike(r"(?i)\\u(0000|d[89a-f])"))


def documents(wh: Warehouse) -> DataFrame:
    """Each vOTU's document with its parsed ``value``, null if it is not valid JSON; of repeated keys the last one counts.

    The setting that allows repeated keys is read when a plan runs, so the documents are parsed here, once.
    """
    spark = wh.taxonomy.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(DUPLICATES)
    spark.conf.set(DUPLICATES, "true")
    try:
        text = F.col("raw_genomad_annotations")
        return wh.taxonomy.filter(text.isNotNull()).select(
            "votu_id", text.alias("text"), F.when(_valid(text), F.try_parse_json(text)).alias("value")).checkpoint()
    finally:
        spark.conf.set(DUPLICATES, before)


def invalid_documents(parsed: DataFrame) -> DataFrame:
    """Those of the parsed :func:`documents` that are not valid JSON."""
    return parsed.filter("value is null").select("votu_id", "text")


def annotation_json_profile(parsed: DataFrame) -> DataFrame:
    """Every field path of the documents with its value types: in how many documents and how often.

    Documents are unfolded one level at a time, all together, until only plain values are left.
    """
    spark = parsed.sparkSession
    kind = F.expr("schema_of_variant(value)")
    value_type = (F.when(F.col("value").isNull(), "invalid").when(kind.startswith("OBJECT"), "object")
                  .when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
                  .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))
    level = parsed.select("votu_id", F.lit("$").alias("path"), "value")
    found = None
    while True:
        level = level.withColumn("value_type", value_type)
        rows = level.select("votu_id", "path", "value_type")
        found = rows if found is None else found.union(rows)
        nested = level.filter("value_type in ('object', 'array')")
        if nested.isEmpty():
            break
        level = nested.select("votu_id", F.col("path").alias("above"), F.col("value").alias("outer_value")).lateralJoin(
            spark.tvf.variant_explode(F.col("outer_value").outer())).select(
            "votu_id", F.when(F.col("key").isNull(), F.concat("above", F.lit("[]")))
            .otherwise(F.concat("above", F.lit("."), "key")).alias("path"), "value")
    return found.groupBy("votu_id", "path", "value_type").agg(F.count("*").alias("n")).groupBy("path", "value_type").agg(
        F.count("*").alias("n_documents"), F.sum("n").alias("n_values"))
