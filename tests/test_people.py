"""Forecast ranges, scores on new people and personal baselines against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from panelcast import spec
from panelcast.plans import modelling, people
from tests.reference_models import ridge_predict, rmse, split


def test_forecast_ranges(spark, sf0001):
    past = modelling.out_of_fold_predictions(spark, sf0001).toPandas()
    band = lambda p: pd.cut(p, [-np.inf, 0.5, 1.5, 2.5, np.inf], labels=["calm", "mild", "moderate", "high"]).astype(str)
    errors = (past["target"] - past["prediction"]).groupby(band(past["prediction"]))
    got = people.forecast_ranges(spark, sf0001).toPandas()
    assert (got["band"] == band(got["prediction"])).all() and len(got) == len(split(_rows(spark, sf0001))[1])
    for q, column in ((0.1, "lower"), (0.9, "upper")):
        expected = got["prediction"] + got["band"].map(errors.quantile(q))
        np.testing.assert_allclose(got[column].astype(float), expected, atol=1e-9)
    known = got[got["lower"].notna()]
    assert (known["inside"] == known["target"].between(known["lower"], known["upper"])).all()


def _rows(spark, data_dir, name="feature_rows"):
    from panelcast.plans.common import saved_rows

    pdf = saved_rows(spark, data_dir, name=name).toPandas()
    pdf["date"] = pd.to_datetime(pdf["date"])
    return pdf


def test_scores_on_new_people(spark, sf0001):
    train, test = split(_rows(spark, sf0001))
    other = split(_rows(spark, sf0001, "cohort_rows"))[1]
    seen = test["user_id"].isin(train["user_id"])
    groups = {"returning": test[seen], "newcomer": test[~seen], "other_population": other}
    got = {r["population"]: r for r in people.performance_on_new_people(spark, sf0001).collect()}
    assert set(got) == {g for g, d in groups.items() if len(d)}
    for g, r in got.items():
        d = groups[g]
        assert (r["n_users"], r["n_rows"]) == (d["user_id"].nunique(), len(d))
        assert r["model_rmse"] == pytest.approx(rmse(d["target"], ridge_predict(train, d, spec.MODEL, 1.0)[0]), abs=1e-8)
        assert r["baseline_rmse"] == pytest.approx(rmse(d["target"], d["sym_mean"]), abs=1e-9)


def test_personal_baselines(spark, sf0001):
    panel = pd.read_parquet(f"{sf0001}/user_days.parquet").drop_duplicates()
    panel["date"] = pd.to_datetime(panel["date"])
    got = people.personal_baseline_forecast(spark, sf0001).toPandas()
    assert len(got) and got["plain_prediction"].notna().all() and (got["plain_prediction"] != got["prediction"]).any()
    for r in got.head(40).itertuples():
        earlier = panel[(panel["user_id"] == r.user_id) & (panel["date"] < pd.Timestamp(r.date))]["sym_mean"].mean()
        today = panel[(panel["user_id"] == r.user_id) & (panel["date"] == pd.Timestamp(r.date))]["sym_mean"].iloc[0]
        assert r.personal_mean == pytest.approx(earlier, nan_ok=True) and r.deviation == pytest.approx(today - earlier, nan_ok=True)
