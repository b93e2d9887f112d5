"""Plain NumPy/pandas versions of the fits, used only to check the Spark jobs."""

import numpy as np
import pandas as pd

from panelcast import spec


def load_rows(spark, data_dir):
    from panelcast.plans.common import saved_rows

    pdf = saved_rows(spark, data_dir).toPandas()
    pdf["date"] = pd.to_datetime(pdf["date"])
    return pdf


def split(pdf):
    cut = pd.Timestamp(spec.CUTOFF)
    return pdf[pdf["date"] < cut].copy(), pdf[pdf["date"] >= cut].copy()


def prep(train, other, cols):
    X = train[list(cols)].astype(float)
    med = X.median().fillna(0.0)
    Xf = X.fillna(med)
    mu, sd = Xf.mean(), Xf.std(ddof=0).replace(0.0, 1.0)
    to = lambda d: ((d[list(cols)].astype(float).fillna(med) - mu) / sd).to_numpy()
    return to(train), to(other)


def ridge_predict(train, other, cols, alpha, label="target"):
    Xt, Xo = prep(train, other, cols)
    y = train[label].to_numpy(float)
    yc = y - y.mean()
    if alpha > 0:
        w = np.linalg.solve(Xt.T @ Xt + alpha * np.eye(Xt.shape[1]), Xt.T @ yc)
        return y.mean() + Xo @ w, w
    A = np.column_stack([np.ones(len(Xt)), Xt])
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    return np.column_stack([np.ones(len(Xo)), Xo]) @ beta, beta[1:]


def rmse(a, b):
    return float(np.sqrt(np.mean((np.asarray(a) - np.asarray(b)) ** 2)))
