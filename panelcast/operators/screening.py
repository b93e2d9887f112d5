"""Feature screening on training rows: distributions, missingness, correlation and advice.

Every operator here computes all columns in one aggregate pass and reshapes the
one-row result (unpivot or explode), so the cost is one scan whatever the width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.bins import equal_width_bin
from panelcast.operators.crossprod import pairwise_correlation
from panelcast.functions.stats import adjusted_skew, pair_count, pearson, sample_sd


def _explode_structs(wide: DataFrame, entries) -> DataFrame:
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def describe_numeric(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max of each column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            sample_sd(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.percentile(x, F.expr("array(0.25, 0.5, 0.75)")).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{i}").cast("long").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("sd"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("median"),
            F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _explode_structs(wide, entries)


def skewness_table(df: DataFrame, cols) -> DataFrame:
    """Bias-adjusted sample skew of each column (0 if constant, null if fewer than 3 values)."""
    wide = df.agg(*[adjusted_skew(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"s{i}").alias("skew")) for i, c in enumerate(cols)]
    return _explode_structs(wide, entries)


def skew_ranking(df: DataFrame, cols, k: int = 6) -> DataFrame:
    """The k columns with the largest absolute adjusted skew, ties by name, nulls last."""
    s = skewness_table(df, cols)
    w = Window.orderBy(F.abs("skew").desc_nulls_last(), F.col("feature"))
    return s.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select("rank", "feature", "skew")


def target_correlation(df: DataFrame, cols, target: str = "target") -> DataFrame:
    """Pairwise-complete Pearson r of each column with the target, ranked by |r|, nulls last."""
    t = F.col(target).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [pearson(x, t).alias(f"r{i}"), pair_count(x, t).alias(f"n{i}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("r"), F.col(f"n{i}").cast("long").alias("n_pairs"))
        for i, c in enumerate(cols)
    ]
    long = _explode_structs(wide, entries)
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "feature", "r", "n_pairs")


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pairwise-complete Pearson matrix as (a, b, r), diagonal included.

    Computed from per-partition masked cross-products (see ``crossprod``), one pass
    over the rows whatever the number of pairs.
    """
    return pairwise_correlation(df, cols)


def collinear_pairs(matrix: DataFrame, cols, threshold: float = 0.8) -> DataFrame:
    """Pairs (a before b in ``cols``) with |r| strictly above the threshold, most collinear first."""
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return (
        matrix.filter(pos[F.col("a")] < pos[F.col("b")])
        .filter(F.abs("r") > threshold)
        .select("a", "b", F.abs("r").alias("abs_r"))
        .orderBy(F.col("abs_r").desc(), "a", "b")
    )


def iqr_outliers(df: DataFrame, cols) -> DataFrame:
    """Percent of non-null values strictly outside the 1.5 IQR fences; 0 when the IQR is 0.

    The quartiles are one aggregate; they are then inlined as literals into a second
    aggregate that counts the values outside the fences.
    """
    qs = df.agg(*[F.percentile(F.col(c).cast("double"), F.expr("array(0.25, 0.75)")).alias(f"q{i}") for i, c in enumerate(cols)]).first()
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        q = qs[f"q{i}"]
        if q is None:
            aggs.append(F.lit(None).cast("double").alias(f"o{i}"))
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        if iqr == 0:
            aggs.append(F.when(F.count(x) > 0, F.lit(0.0)).alias(f"o{i}"))
            continue
        out = (x < F.lit(q1 - 1.5 * iqr)) | (x > F.lit(q3 + 1.5 * iqr))
        aggs.append(F.when(F.count(x) > 0, F.lit(100.0) * F.count_if(out) / F.count(x)).alias(f"o{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"o{i}").alias("outlier_pct")) for i, c in enumerate(cols)]
    return _explode_structs(wide, entries)


def histograms(df: DataFrame, bins_by_col: dict[str, int]) -> DataFrame:
    """Equal-width histograms from min to max, empty bins included; one row per column and bin.

    Ranges come from one aggregate; the bin counts from a second, grouped by (column,
    bin) over the unpivoted values, so it partially aggregates before the shuffle.
    """
    cols = list(bins_by_col)
    rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    entries, frame = [], []
    for i, c in enumerate(cols):
        lo, hi = rng[f"lo{i}"], rng[f"hi{i}"]
        if lo is None:
            continue
        k = bins_by_col[c]
        entries.append(F.struct(F.lit(c).alias("feature"), equal_width_bin(F.col(c).cast("double"), lo, hi, k).alias("bin")))
        w = (hi - lo) / k
        for b in range(k):
            frame.append((c, b, lo + b * w, lo + (b + 1) * w if b < k - 1 else hi))
    spark = df.sparkSession
    schema = T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("bin", T.IntegerType()),
        T.StructField("bin_lo", T.DoubleType()), T.StructField("bin_hi", T.DoubleType()),
    ])
    if not entries:
        return spark.createDataFrame([], schema.add("n", T.LongType()))
    counts = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.feature", "e.bin")
        .filter(F.col("bin").isNotNull())
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The bin frame has sum(k) rows, a size fixed by the arguments, so it is broadcast.
    grid = spark.createDataFrame(frame, schema)
    return (
        F.broadcast(grid).join(counts, ["feature", "bin"], "left")
        .select("feature", "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def box_summary(df: DataFrame, col: str = "target") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and counts beyond them."""
    x = F.col(col).cast("double")
    q = df.agg(F.percentile(x, F.expr("array(0.25, 0.5, 0.75)")).alias("q")).first()["q"]
    if q is None:
        return df.sparkSession.createDataFrame([], "q1 double, median double, q3 double, lower_whisker double, upper_whisker double, n_low bigint, n_high bigint")
    q1, med, q3 = (float(v) for v in q)
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    whiskers = df.agg(
        F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
    ).first()
    lw, uw = whiskers["lower_whisker"], whiskers["upper_whisker"]
    return df.agg(
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
        F.lit(lw).cast("double").alias("lower_whisker"), F.lit(uw).cast("double").alias("upper_whisker"),
        F.count_if(x < F.lit(lw)).alias("n_low"), F.count_if(x > F.lit(uw)).alias("n_high"),
    )


def feature_summary(df: DataFrame, train: DataFrame, cols, notes: DataFrame | None = None) -> DataFrame:
    """Stored type, missing percent and distinct count on all rows; zero-variance flag on train."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    total = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)],
    )
    tr = train.agg(*[F.count_distinct(c).alias(f"t{i}") for i, c in enumerate(cols)])
    from panelcast.operators.combine import one_row

    wide = one_row(total, tr)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(types.get(c, "double")).alias("dtype"),
            F.when(F.col("_n") > 0, F.lit(100.0) * F.col(f"m{i}") / F.col("_n")).alias("missing_pct"),
            F.col(f"d{i}").cast("long").alias("n_distinct"),
            (F.col(f"t{i}") <= 1).alias("zero_variance"),
        )
        for i, c in enumerate(cols)
    ]
    long = _explode_structs(wide, entries)
    if notes is not None:
        # The glossary has one row per model input, a fixed size, so it is broadcast.
        long = long.join(F.broadcast(notes.select("feature", "description")), "feature", "left")
    else:
        long = long.withColumn("description", F.lit(None).cast("string"))
    return long.select("feature", "dtype", "missing_pct", "n_distinct", "description", "zero_variance")


def missing_percent(df: DataFrame, cols) -> DataFrame:
    """Percent of nulls per column, as (feature, pct)."""
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    entries = [
        F.struct(F.lit(c).alias("feature"), F.when(F.col("_n") > 0, F.lit(100.0) * F.col(f"m{i}") / F.col("_n")).alias("pct"))
        for i, c in enumerate(cols)
    ]
    return _explode_structs(wide, entries)


def preprocessing_recipe(df: DataFrame, numeric, categorical, target: str = "target") -> DataFrame:
    """One row of advice per feature; the first matching rule wins in each column."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    t = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"m{i}"),
            pearson(x, t).alias(f"r{i}"),
            adjusted_skew(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
        ]
    for j, c in enumerate(categorical):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"cm{j}"), F.count_distinct(c).alias(f"cd{j}")]
    wide = df.agg(*aggs)

    def miss(i):
        return F.when(F.col("_n") > 0, F.lit(100.0) * F.col(i) / F.col("_n"))

    entries = []
    for i, c in enumerate(numeric):
        frac = F.col(f"m{i}") / F.col("_n")
        r, s = F.col(f"r{i}"), F.col(f"s{i}")
        entries.append(F.struct(
            F.lit(c).alias("feature"),
            F.lit(types.get(c, "double")).alias("dtype"),
            miss(f"m{i}").alias("missing_pct"),
            r.alias("corr_with_target"),
            F.when(frac == 0, "None").when(frac < 0.05, "Median").when(frac <= 0.5, "Advanced").otherwise("Remove").alias("missing_strategy"),
            F.when((F.abs(s) > 2) & ~(F.col(f"lo{i}") < 0), "Log").when(F.abs(s) > 1, "Scale").otherwise("None").alias("transform"),
            F.lit("None (numeric)").alias("encoding"),
            F.when(F.abs(r) > 0.5, "High").when(F.abs(r) >= 0.3, "Medium").otherwise("Low").alias("priority"),
        ))
    for j, c in enumerate(categorical):
        entries.append(F.struct(
            F.lit(c).alias("feature"),
            F.lit(types.get(c, "string")).alias("dtype"),
            miss(f"cm{j}").alias("missing_pct"),
            F.lit(None).cast("double").alias("corr_with_target"),
            F.lit("Mode").alias("missing_strategy"),
            F.lit("None").alias("transform"),
            F.when(F.col(f"cd{j}") <= 15, "One-hot").otherwise("Target/Frequency").alias("encoding"),
            F.lit("Low").alias("priority"),
        ))
    return _explode_structs(wide, entries)


def target_by_category(df: DataFrame, cols=("sex", "country"), target: str = "target", k: int = 10) -> DataFrame:
    """Count and mean target per non-null value, top k by count, with each column's cardinality."""
    parts = []
    for c in cols:
        g = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.avg(target).alias("target_mean")
        )
        card = df.agg(F.count_distinct(c).alias("cardinality")).first()["cardinality"]
        top = g.orderBy(F.col("n").desc(), F.col("value")).limit(k)
        parts.append(top.select(F.lit(c).alias("column_name"), "value", "n", "target_mean", F.lit(card).cast("long").alias("cardinality")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def co_missingness(df: DataFrame, cols) -> DataFrame:
    """Pearson matrix of the null indicators of the given columns."""
    ind = df.select(*[F.col(c).isNull().cast("double").alias(c) for c in cols])
    return correlation_matrix(ind, cols)


def missingness_sample(df: DataFrame, keys, cols, n: int = 2000, seed: int = 42) -> DataFrame:
    """Null mask of a seeded sample of min(n, rows) distinct rows.

    Rows are ordered by a seeded hash of their key, and the first n are taken (a top-n
    that Spark computes per partition before merging).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    picked = df.select(*keys, *cols, h.alias("_h")).orderBy("_h", *keys).limit(n)
    return picked.select(*keys, *[F.col(c).isNull().alias(c) for c in cols])
