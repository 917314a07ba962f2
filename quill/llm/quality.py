"""Quality rules: robust multivariate outliers among text statistics.

Each text becomes a vector of transformed statistics.  Per language and source,
the minimum covariance determinant estimate gives a centre and a scatter that
the bad texts don't pull along, and a text far from the centre by Mahalanobis
distance is rejected.

The estimate repeats concentration steps: measure all distances, keep the
nearer part of the group, and take mean and covariance of that part.  The
nearer part is found from a histogram of distances that also holds the sums for
mean and covariance, so each step is one small aggregate over all rows, however
large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.llm.columns import bound, record
from quill.llm.tables import stored
from quill.session import ensure_checkpoint_dir

WORD_GAP = r"[\x20\x09-\x0D]+"
GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
FEATURES = ["log_words", "word_length", "symbols", "dup_lines", "repeats"]
# Least standard deviation of each feature.  Most clean texts have no symbols
# or repeated lines at all; without a floor the scatter would be singular.
FLOORS = [1.0, 0.4, 0.05, 0.1, 0.1]
SIZE = len(FEATURES)
COVERED = 0.51  # part of a group that the estimate rests on; bad texts can make up nearly all the rest
WIDENED = 1.887  # makes the scatter of the nearer 51 % that of all, for 5 normal features
STEPS = 6
PRIOR = 100  # texts that a group's language, or the corpus, counts for in its estimate
LIMIT = 25.7  # squared distance that one in ten thousand texts would exceed, were the features normal
BINS_PER_LOG = 20
LOWER = [(i, j) for i in range(SIZE) for j in range(i + 1)]


def _removed(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    def windows(all_):
        hashes = F.transform(all_, lambda w: F.xxhash64(w))
        return bound(hashes, lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: record(
                hash=F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)), at=i)))

    def covered(sorted_):
        repeated = F.filter(sorted_, lambda w, i: (F.get(sorted_, i + 1)["hash"] == w["hash"])
                            | (F.when(i > 0, F.get(sorted_, i - 1)["hash"]) == w["hash"]))
        starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
        return bound(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def count(w):
        return F.when(F.size(F.array_distinct(F.transform(w, lambda x: x["hash"]))) == F.size(w), 0).otherwise(
            bound(F.sort_array(w), covered))

    return bound(bound(words, windows), count)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (all 0 for a null text) and ``n_lines`` of lines with a
    word, in place of existing columns of those names."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.ltrim(_removed(line, GAPS[1:])) != "")
    counts = bound(words, lambda w: record(all=F.size(w), repeated=_repeat_words(w)))
    line_counts = bound(lines, lambda x: record(all=F.size(x), distinct=F.size(F.array_distinct(x))))
    return (docs.withColumns({"_words": counts, "_lines": line_counts})
            .withColumns({
                "n_words": F.col("_words.all").cast("long"),
                "word_chars": F.length(_removed(whole, GAPS)).cast("long"),
                "n_symbols": (F.length(whole) - F.length(_removed(whole, SYMBOLS))).cast("long"),
                "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("long"),
                "n_repeat_words": F.col("_words.repeated").cast("long"),
                "n_lines": F.col("_lines.all").cast("long")})
            .drop("_words", "_lines"))


def _features() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log1p("n_words"), F.col("word_chars") / words,
            F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
            F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), F.col("n_repeat_words") / words]


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _groups(lang: str, source: str) -> list[Column]:
    """Keys of the group, its language and the corpus; nulls are values of their own."""
    return [F.to_json(F.struct(F.lit(level).alias("level"), *[F.col(c) for c in columns]))
            for level, columns in enumerate([[lang, source], [lang], []])]


def _distance(features: list[Column]) -> Column:
    """Squared Mahalanobis distance by ``centre`` and ``whiten``, the inverse of
    the scatter's Cholesky factor, row by row."""
    centred = [features[j] - F.col("centre")[j] for j in range(SIZE)]
    rows = [sum((F.col("whiten")[LOWER.index((i, j))] * centred[j] for j in range(i + 1)), F.lit(0.0))
            for i in range(SIZE)]
    return sum((row * row for row in rows), F.lit(0.0))


def _scatter(moments: DataFrame) -> DataFrame:
    """From ``n``, sums ``s_i`` and sums of products ``p_i_j`` of each group:
    ``centre``, and the lower half of ``scatter`` row by row."""
    mean = [F.col(f"s_{i}") / F.col("n") for i in range(SIZE)]
    return moments.select("group", "rows", F.array(*mean).alias("centre"), F.array(*[
        WIDENED * (F.col(f"p_{i}_{j}") / F.col("n") - mean[i] * mean[j]) + (FLOORS[i] ** 2 if i == j else 0)
        for i, j in LOWER]).alias("scatter"))


def _whitened(groups: DataFrame) -> DataFrame:
    """Adds ``whiten``, the inverse of the Cholesky factor of ``scatter``."""
    out = groups
    for at, (i, j) in enumerate(LOWER):  # Cholesky factor
        rest = F.col("scatter")[at] - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in range(SIZE):  # its inverse, column by column
        for i in range(j, SIZE):
            rest = F.lit(1.0 if i == j else 0.0) - sum(
                (F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    return out.select(*groups.columns, F.array(*[F.col(f"w_{i}_{j}") for i, j in LOWER]).alias("whiten"))


def _blended(own: Column, wider: Column) -> Column:
    """An estimate drawn toward that of a wider group as if ``PRIOR`` texts of
    the latter were in it; the smaller a group, the more it follows."""
    rows = F.coalesce(own["rows"], F.lit(0))
    weight = rows / (rows + PRIOR)

    def mixed(name: str) -> Column:
        return F.zip_with(F.coalesce(own[name], wider[name]), wider[name], lambda x, y: weight * x + (1 - weight) * y)

    return record(centre=mixed("centre"), scatter=mixed("scatter"))


def estimate_groups(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Centre and scatter per group of the texts that pass the base rules:
    columns ``group``, ``rows``, ``centre`` and ``scatter``.

    Starts from medians and the floors, then repeats concentration steps.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    vectors = (measured.where(~_base_failed())
               .select(F.explode(F.array(*_groups(lang, source))).alias("group"),
                       *[f.cast("double").alias(name) for f, name in zip(_features(), FEATURES)]).checkpoint())
    x = [F.col(name) for name in FEATURES]
    scale = F.array(*[F.lit(1 / FLOORS[i] if i == j else 0.0) for i, j in LOWER])
    groups = vectors.groupBy("group").agg(
        F.count("*").alias("rows"), F.array(*[F.percentile_approx(c, 0.5, 1000) for c in x]).alias("centre")).withColumn(
        "whiten", scale)
    sums = {"n": F.count("*")} | {f"s_{i}": F.sum(x[i]) for i in range(SIZE)} | {
        f"p_{i}_{j}": F.sum(x[i] * x[j]) for i, j in LOWER}
    for _ in range(STEPS):
        groups = stored(groups, "quality-groups")
        bins = F.floor(F.log(_distance(x) + 1e-3) * BINS_PER_LOG)
        histogram = vectors.join(groups, "group").groupBy("group", "rows", bins.alias("bin")).agg(
            *[total.alias(name) for name, total in sums.items()])
        nearer = histogram.selectExpr(
            "*", "sum(n) over (partition by group order by bin) - n as passed").where(F.col("passed") < COVERED * F.col("rows"))
        # Copies share a bin, so of the last one only the part that is still needed counts.
        share = F.least(F.lit(1.0), (COVERED * F.col("rows") - F.col("passed")) / F.col("n"))
        groups = _whitened(_scatter(nearer.withColumn("share", share).groupBy("group", "rows").agg(
            *[F.sum(F.col(name) * F.col("share")).alias(name) for name in sums])))
    return stored(groups.drop("whiten"), "quality-groups")


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to texts with statistics.

    A text fails the base rules with under 50 words or if over half of its
    words are in repeated three-word windows.  Others are kept unless their
    squared distance from their group's centre exceeds ``LIMIT``.  A group is a
    language and source, null being a value like others.  Its estimate is drawn
    toward that of its language, and that toward the whole corpus, the more so
    the fewer texts it has; a small corpus widens all of them.  ``measured`` is
    read twice.
    """
    numbers = stored(measured.select(lang, source, *STATISTICS), "text-statistics")
    known = estimate_groups(numbers, lang, source)
    levels = _groups(lang, source)
    wanted = numbers.select(levels[0].alias("own"), F.posexplode(F.array(*levels)).alias("level", "group")).distinct()
    estimate = F.struct("rows", "centre", "scatter")
    found = wanted.join(known, "group").groupBy("own").agg(
        *[F.max(F.when(F.col("level") == i, estimate)).alias(name) for i, name in enumerate(("group", "language", "corpus"))])
    blended = found.withColumn("language", _blended(F.col("language"), F.col("corpus"))).withColumn(
        "group", _blended(F.col("group"), F.col("language")))
    unsure = 1 + PRIOR / F.col("corpus.rows")
    chosen = _whitened(blended.select("own", "group.centre", F.transform("group.scatter", lambda x: x * unsure).alias("scatter")))
    chosen = stored(chosen.drop("scatter"), "quality-estimates")
    judged = measured.withColumn("own", levels[0]).join(chosen, "own", "left").withColumns(
        {"base_failed": _base_failed(), "distance": _distance(_features())})
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))).drop(
        "own", "centre", "whiten")
