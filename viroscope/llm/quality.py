"""Quality rules whose limits follow the corpus.

Every text gets a few signals (word length, symbols, repeated lines, repeated
passages).  Their distributions are summarised per language and source in
quantile sketches, the limits are read from the sketches, and each document is
joined with the limits of its own group.  The limits of a source are drawn towards
those of its whole language, the more so the fewer documents it has.

A sketch is a table of counts over logarithmic bins, so a quantile has a bounded
relative error, two sketches merge by adding counts, and the merged sketch does
not depend on how rows were spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viroscope.llm.storage import SPACE, read, stored

WINDOW = 5           # words in a repeated passage
BIN_RATIO = 1.02     # a quantile is within 1 % of an observed value
PRIOR = 200          # documents that the limits of a whole language count for beside a source's own

# signal: (smallest distance of a limit from the median, has a lower limit,
#          (a, b): a text whose count b is small may lie a / sqrt(b) further out, as its ratio varies more)
SIGNALS = {
    "word_length": (2.0, True, (8.0, "n_words")),
    "symbols_per_word": (0.2, False, (1.0, "n_words")),
    "repeated_lines": (0.3, False, (1.0, "n_lines")),
    "repeated_words": (0.2, False, (1.0, "n_words")),
}
FENCE = 4.0          # limits lie this many interquartile ranges outside the quartiles


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    A null text has no words.  A repeated passage is a run of five words that the
    text holds twice or more; n_repeat_words counts the words that lie in one.
    """
    # Arrays that lambdas read are columns of their own, used more than once, so
    # that the optimizer keeps them outside the lambdas.
    raw = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(raw, F.lit(" \t\n\x0b\f\r"))
    df = docs.withColumn("_words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE)))
    df = df.withColumn("_lines", F.filter(F.split(raw, "\n"), lambda s: F.btrim(s, F.lit(" \t\n\x0b\f\r")) != ""))
    n = F.size("_words")
    df = df.select(
        *docs.columns,
        n.cast("long").alias("n_words"),
        F.length(F.translate(raw, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(raw) - F.length(F.translate(raw, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, F.transform(
            F.sequence(F.lit(0), n - WINDOW),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
        )).otherwise(F.array().cast("array<bigint>")).alias("_passages"),
    )
    # Most texts repeat nothing, which comparing two sizes shows; only the others sort their passages.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_passages")) < F.size("_passages"),
        F.sort_array(F.transform("_passages", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, j: (F.get("_sorted", j + 1)["h"] == x["h"])
                 | ((j > 0) & (F.get("_sorted", j - 1)["h"] == x["h"]))),
        lambda x: x["i"])))
    gaps = F.transform("_starts", lambda at, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - at, F.lit(WINDOW))))
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    return df.select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                     F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def signals(measured: DataFrame) -> DataFrame:
    """Ratios that compare across texts of any length; 0 for texts without words."""
    def ratio(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return measured.withColumns({
        "word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
    })


def sketch(scored: DataFrame, groups: list[str]) -> DataFrame:
    """One row per group, signal and logarithmic bin, with the number of documents in it."""
    bins = scored.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), F.when(F.col(name) > 0, F.ceil(
            F.log(F.col(name)) / F.log(F.lit(BIN_RATIO)))).otherwise(-1_000_000).alias("bin"))
        for name in SIGNALS])).alias("s")).select(*groups, "s.*")
    return bins.groupBy(*groups, "signal", "bin").agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """Merge sketches into those of coarser groups."""
    return sketches.groupBy(*groups, "signal", "bin").agg(F.sum("n").alias("n"))


def limits(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: its size and, for every signal, the lowest and highest value to keep."""
    keys = [*groups, "signal"]
    running = Window.partitionBy(*keys).orderBy("bin")
    value = F.when(F.col("bin") == -1_000_000, 0.0).otherwise(F.pow(F.lit(BIN_RATIO), F.col("bin")))
    ranked = sketches.select(*keys, value.alias("value"), F.sum("n").over(running).alias("upto"),
                             F.sum("n").over(Window.partitionBy(*keys)).alias("size"))
    quantile = {q: F.min(F.when(F.col("upto") >= q * F.col("size"), F.col("value"))) for q in (0.25, 0.5, 0.75)}
    found = ranked.groupBy(*keys).agg(F.max("size").alias("size"), quantile[0.25].alias("low"),
                                      quantile[0.5].alias("mid"), quantile[0.75].alias("high"))
    reach = F.col("high") - F.col("low")
    per_signal = []
    for name, (least, two_sided, _) in SIGNALS.items():
        here = F.col("signal") == name
        top = F.greatest(F.col("high") + FENCE * reach, F.col("mid") + least)
        bottom = F.least(F.col("low") - FENCE * reach, F.col("mid") - least) if two_sided else F.lit(0.0)
        per_signal += [F.max(F.when(here, top)).alias(f"{name}_max"), F.max(F.when(here, bottom)).alias(f"{name}_min")]
    return found.groupBy(*groups).agg(F.max("size").alias("group_size"), *per_signal)


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Measure every document and mark the ones outside the limits of their group.

    Returns the columns of ``docs`` without the text, the measures, the signals,
    ``base_failed`` (under ten words, or over a fifth of them in repeated passages)
    and ``kept``.  Null languages and sources are groups like any other.  Repeated
    rows are judged alike, an empty table gives an empty result, and columns of
    ``docs`` that share a name with a result column are replaced.
    """
    made = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            *SIGNALS}
    others = [c for c in docs.columns if c not in made and c not in (text, lang, source)]
    plain = docs.select(*others, F.col(lang).alias("_lang"), F.col(source).alias("_source"), F.col(text).alias("_text"))
    scored = stored(signals(measure(plain, "_text").drop("_text")), "text-signals")
    by_source = stored(sketch(scored, ["_lang", "_source"]), "signal-sketches")
    own = limits(by_source, ["_lang", "_source"]).alias("own")
    wide = limits(merge(by_source, ["_lang"]), ["_lang"]).alias("wide")
    joined = (scored.alias("d")
              .join(own, F.col("d._lang").eqNullSafe(F.col("own._lang"))
                    & F.col("d._source").eqNullSafe(F.col("own._source")), "left")
              .join(wide, F.col("d._lang").eqNullSafe(F.col("wide._lang")), "left"))
    trust = F.col("own.group_size") / (F.col("own.group_size") + PRIOR)

    def blended(limit: str) -> Column:
        return trust * F.col(f"own.{limit}") + (1 - trust) * F.col(f"wide.{limit}")

    inside = F.lit(True)
    for name, (_, _, (width, count)) in SIGNALS.items():
        slack = width / F.sqrt(F.greatest(F.col(f"d.{count}"), F.lit(1)))
        inside &= F.col(f"d.{name}").between(blended(f"{name}_min") - slack, blended(f"{name}_max") + slack)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    names = [c for c in scored.columns if c not in ("_lang", "_source")]
    return joined.select(*[F.col(f"d.{c}") for c in names], F.col("d._lang").alias(lang),
                         F.col("d._source").alias(source), base_failed.alias("base_failed"),
                         (~base_failed & inside).alias("kept"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge(read(spark, folder, "documents").select("doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *SIGNALS)
