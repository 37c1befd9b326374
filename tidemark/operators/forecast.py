"""Forecasting the run-up to recessions from the yearly growth of all series.

A penalised logistic regression has as many weights as there are series, but
its weights are sums over the trained months.  So Spark adds up the inner
products of the months over all series, a table bounded by the calendar; the
model is solved on that, and the weights by series come from a second pass.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import monthly
from tidemark.operators.monthly import value_matrix
from tidemark.sources.lake import materialize

# Python workers get these functions by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(monthly)

#: Growth beyond this many percent, up or down, counts as this much.
MOST_GROWTH = 1000.0
#: Inputs that vary less than this over the trained months are left out.
LEAST_DEVIATION = 1e-6


def standard_inputs(growth: np.ndarray, trained: np.ndarray) -> np.ndarray:
    """Rows of ``growth`` (series, months) centred and scaled by their trained months; unknown values and left-out rows are 0."""
    x = np.clip(growth, -MOST_GROWTH, MOST_GROWTH)
    known = ~np.isnan(x)
    used = known & trained
    count = np.maximum(used.sum(axis=1), 1)[:, None]
    centred = x - np.where(used, x, 0).sum(axis=1)[:, None] / count
    deviation = np.sqrt(np.where(used, centred**2, 0).sum(axis=1)[:, None] / count)
    varies = deviation >= LEAST_DEVIATION
    return np.where(known & varies, centred / np.where(varies, deviation, 1), 0)


def _month_products(trained: np.ndarray):
    def run(batches):
        total = np.zeros((len(trained), len(trained)))
        for batch in batches:
            if batch.num_rows:
                x = standard_inputs(value_matrix(batch.column("values")), trained)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["month", "values"])

    return run


def _add_up(rows: pa.Table) -> pa.Table:
    total = value_matrix(rows["values"]).sum(axis=0)
    return pa.table({"month": rows["month"].slice(0, 1), "values": pa.array([total], pa.list_(pa.float64()))})


def _series_weights(trained: np.ndarray, by_month: np.ndarray):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                weights = standard_inputs(value_matrix(batch.column("values")), trained)[:, trained] @ by_month
                yield pa.RecordBatch.from_arrays([batch.column("symbol"), pa.array(weights)], ["symbol", "weight"])

    return run


def fit_logistic(products: np.ndarray, labels: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept, and the factor with which each month's inputs add to the weights, of the regression's one minimum.

    ``products`` holds the inner products of the months' inputs.  Newton's
    method runs on coordinates that have the same products.
    """
    size, axes = np.linalg.eigh(products)
    x = np.column_stack([np.ones(len(labels)), axes * np.sqrt(np.maximum(size, 0))])
    ridge = np.r_[0.0, np.full(len(labels), penalty)]

    def loss(w: np.ndarray) -> float:
        return float(np.mean(np.logaddexp(0, x @ w) - labels * (x @ w)) + ridge @ w**2 / 2)

    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = _probability(x @ w)
        slope = x.T @ (p - labels) / len(labels) + ridge * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(labels) + np.diag(ridge), slope)
        if slope @ step < 1e-22:
            break
        part = 1.0
        while part > 1e-6 and loss(w - part * step) > loss(w):
            part /= 2
        w = w - part * step
    return float(w[0]), (labels - _probability(x @ w)) / (len(labels) * penalty)


def _probability(score: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -score))


def forecast_labels(growth: DataFrame, labels: DataFrame, split: dt.date, penalty: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """``(date, label, trained, probability)`` of every month end, and ``(symbol, weight)`` of every series.

    ``growth (symbol, values)`` has one value per month end of ``labels (date,
    RecInit)``.  The model learns from months at least a year before ``split``,
    as later labels were not known by then.  Raises ValueError if their labels
    are all equal.
    """
    spark = growth.sparkSession
    months = labels.where(F.col("date") == F.last_day("date")).select(
        "date", "RecInit", (F.col("date") <= F.add_months(F.lit(split), -12)).alias("trained")
    ).orderBy("date").toPandas()
    label, trained = months["RecInit"].to_numpy(float), months["trained"].to_numpy(bool)
    if len(set(label[trained])) < 2:
        raise ValueError(f"the labels known before {split} are all equal")
    inputs = materialize(growth)
    shape = "month int, values array<double>"
    summed = inputs.mapInArrow(_month_products(trained), shape).groupBy("month").applyInArrow(_add_up, shape)
    products = value_matrix(summed.orderBy("month").toArrow()["values"])
    base, by_month = fit_logistic(products[np.ix_(trained, trained)], label[trained], penalty)
    chance = _probability(base + products[:, trained] @ by_month)
    rows = list(zip(months["date"], label.astype(int).tolist(), trained.tolist(), chance.tolist(), strict=True))
    weights = inputs.mapInArrow(_series_weights(trained, by_month), "symbol string, weight double")
    return spark.createDataFrame(rows, "date date, label int, trained boolean, probability double"), weights


def log_loss(forecast: DataFrame) -> DataFrame:
    """``(trained, months, log_loss)``: mean log loss of the trained and of the later months."""
    hit = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return forecast.groupBy("trained").agg(F.count(F.lit(1)).alias("months"), F.avg(-F.ln(F.greatest(hit, F.lit(1e-300)))).alias("log_loss"))
