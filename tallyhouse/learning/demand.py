"""Forecast daily category demand using Poisson regression on weekday, seasonality and trend."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, when

from tallyhouse import sales
from tallyhouse.sources.tables import SalesTables

HORIZON_DAYS = 28
DAYS_PER_YEAR = 365.25
YEARLY_FOURIER_ORDER = 2
_FIT_ITERATIONS = 50


def forecast_category_demand(
    tables: SalesTables, horizon: int = HORIZON_DAYS, held_out_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each category's daily ``forecast_units`` for the ``horizon`` days after the cutoff.

    The training cutoff is ``held_out_days`` before the latest order, so the forecast can be
    evaluated against ``actual_units``. Pass 0 to forecast beyond the latest order, where
    ``actual_units`` is null.

    Spark aggregates order lines to one row per category and day, so the input to each fit is
    bounded by the number of days, regardless of sales volume.
    """

    def forecast_category(daily_pdf: pd.DataFrame) -> pd.DataFrame:
        ages = np.arange(
            max(daily_pdf["age"].max(), held_out_days), held_out_days - horizon - 1, -1
        )
        units = (
            daily_pdf.set_index("age")["units"].reindex(ages, fill_value=0).to_numpy()
        )
        is_train = ages >= held_out_days
        result = pd.DataFrame({"age": ages, "units": units, "forecast_units": 0.0})
        result.insert(
            0, "product_category_id", daily_pdf["product_category_id"].iloc[0]
        )
        if not units[is_train].any():
            return result.iloc[:0]

        years = (held_out_days - ages) / DAYS_PER_YEAR
        angles = [
            2 * np.pi * harmonic * years
            for harmonic in range(1, YEARLY_FOURIER_ORDER + 1)
        ]
        weekday_dummies = np.eye(7)[ages % 7].T
        features = [
            np.ones(len(ages)),
            *weekday_dummies,
            years,
            *np.sin(angles),
            *np.cos(angles),
        ]
        design_matrix = np.column_stack(features)

        # Fit with damped Newton steps; sample weights decay with a one-year half-life. The ridge
        # penalty shrinks coefficients toward zero when the history is too short to estimate them.
        x_train = design_matrix[is_train]
        weights = 2.0 ** years[is_train]
        mean_units = units[is_train].mean()
        coefficients = np.zeros(len(features))
        for _ in range(_FIT_ITERATIONS):
            predicted = np.exp(np.minimum(x_train @ coefficients, 30))
            gradient = (
                x_train.T @ (weights * (units[is_train] / mean_units - predicted))
                - coefficients
            )
            hessian = (x_train.T * (weights * predicted)) @ x_train + np.eye(
                len(features)
            )
            step = np.linalg.solve(hessian, gradient)
            coefficients += step / max(1.0, np.abs(step).max())
        return result[~is_train].assign(
            forecast_units=mean_units * np.exp(design_matrix[~is_train] @ coefficients)
        )

    daily_units = (
        sales.filter_purchases(sales.with_age(tables.orders))
        .join(tables.products, "product_id")
        .groupBy("product_category_id", "age")
        .agg(F.sum("quantity_ordered").alias("units"))
    )
    forecasts = daily_units.groupBy("product_category_id").applyInPandas(
        forecast_category,
        "product_category_id bigint, age int, units bigint, forecast_units double",
    )
    return forecasts.select(
        "product_category_id",
        date_sub(sales.latest_date(tables.orders), "age").alias("order_date"),
        when(col("age") >= 0, col("units")).alias("actual_units"),
        "forecast_units",
    )
