"""Robust outliers among text statistics.

Each document becomes a vector of transformed statistics.  For each language
and source the minimum-covariance-determinant estimate gives the centre and
spread of its ordinary documents: starting from medians, it is fitted again and
again to the three quarters of documents that lie nearest.  Documents far from
the centre by Mahalanobis distance are rejected.  All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm.frames import GAP, Scratch, let
from kedai.llm.words import BLANKS

SYMBOLS = "#*$%&|<>"
FEATURES = ("x0", "x1", "x2", "x3")
#: Share of documents that the estimate rests on, and the factor that makes its spread right for normal data.
CORE, CONSISTENCY = 0.75, 1.486
STEPS = 6
#: Variance that is added to each feature, so that uniform groups don't reject small differences.
FLOOR = 0.01
#: Squared distance beyond which a document is an outlier: the 99 % quantile of chi-square for four features.
CUTOFF = 13.277
#: Groups with fewer distinct vectors share one estimate.
LEAST_GROUP = 50


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more, by sorting window hashes with their places.

    A window's hash loses as many bits as its place needs: 40 and more remain
    for texts of up to sixteen million words.
    """
    n = F.size(hashes)

    def covered(bits: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.call_function(
            "shiftleft", F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]), bits).bitwiseOR(i.cast("long")))

        def repeated(ordered: Column) -> Column:
            def near(x: Column, k: Column) -> Column:
                return F.call_function("shiftright", x.bitwiseXOR(F.get(ordered, k)), bits) == 0
            return F.filter(ordered, lambda x, k: near(x, k - 1) | near(x, k + 1))
        places = F.transform(let(F.sort_array(windows), repeated), lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))
    return F.when(n < 3, 0).otherwise(let(F.length(F.bin(n)), covered))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of its whole texts.

    Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return docs.withColumns({
        "stats": let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.struct(F.size(h).alias("n"), _repeated_words(h).alias("again"))),
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
    }).withColumns({"n_words": F.col("stats.n").cast("long"), "n_repeat_words": F.col("stats.again").cast("long")}).drop("stats")


def _moments() -> list[Column]:
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[:i + 1]]
    return [F.count("*").alias("n"), *(F.sum(x).alias(f"s_{x}") for x in FEATURES), *(F.sum(F.col(a) * F.col(b)).alias(f"s_{a}{b}") for a, b in pairs)]


def _spread(sums: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each pool's sums."""
    out = sums.select("pool", "n", *(F.col(c) for c in sums.columns if c.startswith("s_")), *((F.col(f"s_{x}") / F.col("n")).alias(f"m_{x}") for x in FEATURES))
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES[:i + 1]):
            value = CONSISTENCY * (F.col(f"s_{a}{b}") / F.col("n") - F.col(f"m_{a}") * F.col(f"m_{b}")) + (FLOOR if a == b else 0)
            for c in FEATURES[:j]:
                value -= F.col(f"l_{a}{c}") * F.col(f"l_{b}{c}")
            value = F.sqrt(F.greatest(value, F.lit(FLOOR / 2))) if a == b else value / F.col(f"l_{b}{b}")
            out = out.withColumn(f"l_{a}{b}", value)
    return out.select("pool", *(c for c in out.columns if c[:2] in ("m_", "l_")))


def _distance(points: DataFrame, spread: DataFrame) -> DataFrame:
    """``points`` with ``distance``, the squared Mahalanobis distance from its pool's centre."""
    out = points.join(spread, "pool")
    for i, a in enumerate(FEATURES):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in FEATURES[:i]:
            rest -= F.col(f"l_{a}{b}") * F.col(f"y_{b}")
        out = out.withColumn(f"y_{a}", rest / F.col(f"l_{a}{a}"))
    return out.withColumn("distance", sum((F.col(f"y_{x}") * F.col(f"y_{x}") for x in FEATURES), F.lit(0.0))).select(*points.columns, "distance")


def robust_spread(points: DataFrame, scratch: Scratch) -> DataFrame:
    """The minimum-covariance-determinant centre and spread of each ``pool``.

    One pass a step: sums are kept for narrow bands of distance, and the bands
    nearest to the centre that hold the core are added up.
    """
    middle = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(x) for x in FEATURES]
    start = points.groupBy("pool").agg(*middle)
    scale = {a: F.greatest((F.col(a)[2] - F.col(a)[0]) / 1.35, F.lit(FLOOR ** 0.5)) for a in FEATURES}
    spread = scratch.keep(start.select("pool", *(F.col(x)[1].alias(f"m_{x}") for x in FEATURES), *(
        (scale[a] if a == b else F.lit(0.0)).alias(f"l_{a}{b}") for i, a in enumerate(FEATURES) for b in FEATURES[:i + 1])))
    for _ in range(STEPS):
        band = F.floor(F.log2(F.col("distance") + 1e-6) * 8)
        bands = _distance(points, spread).groupBy("pool", band.alias("band")).agg(*_moments())
        inner = F.sum("n").over(Window.partitionBy("pool").orderBy("band")) - F.col("n")
        core = bands.withColumn("inner", inner).withColumn("all", F.sum("n").over(Window.partitionBy("pool"))).where(F.col("inner") < CORE * F.col("all"))
        spread = scratch.keep(_spread(core.groupBy("pool").agg(*(F.sum(c).alias(c) for c in bands.columns[2:]))))
    return spread


def flag_outliers(docs: DataFrame) -> DataFrame:
    """``docs`` (with text, lang and source) with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of under 50 words or with more than half of
    their words in repeated windows; they are never kept and don't shape the
    estimate.  Equal vectors count once in it, so copies can't form its core.
    """
    words = F.greatest("n_words", F.lit(1))
    made = with_statistics(docs).drop("text").withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "x0": F.log((F.col("word_chars") + 1) / words), "x1": F.log1p(F.col("n_symbols") / words),
        "x2": F.sqrt(F.col("n_dup_lines") / words), "x3": F.sqrt(F.col("n_repeat_words") / words),
        "pool": F.to_json(F.struct("lang", "source"))})
    with Scratch(docs.sparkSession, "quality") as scratch:
        made = scratch.keep(made, result=True)
        points = made.where("not base_failed").select("pool", *FEATURES).distinct()
        large = scratch.keep(points.groupBy("pool").count().where(F.col("count") >= LEAST_GROUP).select("pool", F.col("pool").alias("own")), result=True)
        points = scratch.keep(points.join(large, "pool", "left").select(F.coalesce("own", F.lit("")).alias("pool"), *FEATURES))
        spread = scratch.keep(robust_spread(points, scratch), result=True)
    made = made.join(large, "pool", "left").withColumn("pool", F.coalesce("own", F.lit(""))).drop("own")
    out = _distance(made.where("not base_failed"), spread).unionByName(made.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF)).drop("pool", *FEATURES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document."""
    out = flag_outliers(table(spark, root, "documents").select("doc_id", "text", "lang", "source"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
