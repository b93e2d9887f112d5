"""How far forecasts can be trusted, and for whom: ranges, people never seen in training, and each person's own usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import features, linear, metrics
from panelcast.operators.ranking import ranked_quantiles
from panelcast.plans import modelling
from panelcast.plans.common import saved_rows, train_test
from panelcast.session import materialise
from panelcast.sources.io import read_panel


def severity_band(value: Column) -> Column:
    """The severity band of a forecast; the lowest band has no lower end and the highest no upper end."""
    *named, last = spec.SEVERITY_BANDS
    out = F.lit(last[0])
    for name, _, upper in reversed(named):
        out = F.when(value <= upper, name).otherwise(out)
    return F.when(value.isNotNull(), out)


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test row the range that should hold tomorrow's severity four times out of five.

    It spans the 10% to 90% quantiles of the held-out errors on training rows that were
    forecast in the same band, so test targets never change it.
    """
    past = modelling.out_of_fold_predictions(spark, data_dir)
    past = materialise(past.withColumn("band", severity_band(F.col("prediction"))), "past-errors")
    quantiles = ranked_quantiles(past, F.col("target") - F.col("prediction"), [0.1, 0.9], F.col("band"))
    edge = lambda i: F.coalesce(*[F.when(F.col("band") == b, F.lit(float(q[i]))) for b, q in quantiles.items()], F.lit(None).cast("double"))
    rows = modelling.ridge_next_day(spark, data_dir).withColumn("band", severity_band(F.col("prediction")))
    rows = rows.withColumns({"lower": F.col("prediction") + edge(0), "upper": F.col("prediction") + edge(1)})
    return rows.select("user_id", "date", "target", "prediction", "band", "lower", "upper", F.col("target").between(F.col("lower"), F.col("upper")).alias("inside"))


def performance_on_new_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of the final model on people it was trained on, on newcomers, and on another population."""
    train, test = train_test(saved_rows(spark, data_dir))
    fit = linear.fit_linear(train, spec.MODEL, "target", "ridge", spec.RIDGE_ALPHA)
    known = train.select("user_id").distinct().withColumn("known", F.lit(True))
    own = test.join(known, "user_id", "left").withColumn("population", F.when(F.col("known"), "returning").otherwise("newcomer")).drop("known")
    other = train_test(saved_rows(spark, data_dir, name="cohort_rows"))[1].withColumn("population", F.lit("other_population"))
    rows = own.unionByName(other).withColumn("prediction", fit.prediction())
    model, base = metrics.metric_columns(), metrics.metric_columns(pred="sym_mean")
    scores = rows.groupBy("population").agg(
        F.count_distinct("user_id").alias("n_users"), model[0].alias("n_rows"), model[1].alias("model_rmse"), model[2].alias("model_mae"),
        model[3].alias("model_r2"), base[1].alias("baseline_rmse"),
    )
    return scores.withColumn("improvement_pct", F.expr("try_divide(100 * (baseline_rmse - model_rmse), baseline_rmse)"))


def personal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecasts with and without each person's own mean severity over all their earlier days."""
    day = F.datediff("date", F.lit("1970-01-01"))
    before = Window.partitionBy("user_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    panel = read_panel(spark, data_dir).distinct().withColumn("personal_mean", F.avg("sym_mean").over(before))
    rows = materialise(features.add_derived(features.modelling_rows(panel, keep=("personal_mean",))), "personal-rows")
    train, test = train_test(rows)
    cols = [*spec.MODEL, "personal_mean"]
    fills, moments = linear.fit_sets(train, cols, ["target"], None)
    fit = lambda used: linear.fit_subset(moments[linear.ALL], fills[linear.ALL], cols, used, "target", "ridge", spec.RIDGE_ALPHA)
    return test.select(
        "user_id", "date", "target", "personal_mean", (F.col("sym_mean") - F.col("personal_mean")).alias("deviation"),
        fit(list(spec.MODEL)).prediction().alias("plain_prediction"), fit(cols).prediction().alias("prediction"),
    )
