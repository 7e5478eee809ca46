"""Models: the next-day close regression and the direction classifier.

Close regression. ``close ~ sma + ticker_encoded`` with an intercept is a
least-squares fit with one shared slope on the moving average and one offset
per ticker (the one-hot slots plus the intercept span exactly the per-ticker
constants). Its exact solution is the within-ticker estimator::

    slope     = sum_t Sxy_t / sum_t Sxx_t     (centred within each ticker)
    offset_t  = mean(close_t) - slope * mean(sma_t)

so it is computed with one ``groupBy("ticker")`` of stable co-moment
aggregates (``covar_pop``, ``var_pop``; partial aggregation makes a hot ticker
cheap) and a sum over tickers. Nothing scales with the number of tickers on
the driver, unlike a normal-equation solve over a k-wide one-hot vector.

Direction classifier. MLlib's ``LogisticRegression`` (distributed
tree-aggregated gradients), unregularised, with intercept, at most 100
iterations, binomial for two classes and multinomial for three.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.session import materialize_small

# ---------------------------------------------------------------- regression


def fit_close(train: DataFrame) -> DataFrame:
    """Fit the close model; one row per ticker: ticker, slope, offset, n.

    ``slope`` is the same on every row (NULL when every ticker's sma is
    constant). ``train`` needs ticker, sma and close.
    """
    per_ticker = train.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sma").alias("_mean_x"),
        F.avg("close").alias("_mean_y"),
        F.covar_pop("sma", "close").alias("_cxy"),
        F.var_pop("sma").alias("_vxx"),
    )
    # Stored once: the shared slope sums over it, then every ticker reads it.
    per_ticker = materialize_small(per_ticker, "close_moments")
    shared = per_ticker.agg(F.try_divide(F.sum(F.col("_cxy") * F.col("n")), F.sum(F.col("_vxx") * F.col("n")))).first()[0]
    slope = F.lit(shared).cast("double")
    return per_ticker.select(
        "ticker",
        slope.alias("slope"),
        (F.col("_mean_y") - slope * F.col("_mean_x")).alias("offset"),
        "n",
    )


def close_model_terms(coefficients: DataFrame) -> DataFrame:
    """The fitted model as (term, estimate): 'sma' then 'offset:<ticker>' rows."""
    slope_row = coefficients.agg(F.first("slope", ignorenulls=False).alias("estimate")).select(
        F.lit("sma").alias("term"), "estimate"
    )
    offsets = coefficients.select(
        F.concat(F.lit("offset:"), F.col("ticker")).alias("term"), F.col("offset").alias("estimate")
    )
    return slope_row.unionByName(offsets)


def sized_coefficients(coefficients: DataFrame) -> DataFrame:
    """The coefficient table written out, so joins against it are sized by its files."""
    return materialize_small(coefficients.select("ticker", "slope", "offset"), "close_model")


def predict_close(
    rows: DataFrame, coefficients: DataFrame, sma_col: str = "sma", sized: bool = False
) -> DataFrame:
    """Add ``prediction = slope * sma + offset`` of the row's ticker.

    A ticker without a fitted offset gets NULL. The coefficient table has one
    row per ticker; unless ``sized`` says it already was, it is written out
    first so the planner broadcasts it by its real size instead of shuffling
    the rows by ticker.
    """
    coef = coefficients.select("ticker", "slope", "offset") if sized else sized_coefficients(coefficients)
    return (
        rows.join(coef, "ticker", "left")
        .withColumn("prediction", F.col("slope") * F.col(sma_col) + F.col("offset"))
        .drop("slope", "offset")
    )


def regression_metrics(scored: DataFrame, label: str = "close", prediction: str = "prediction") -> DataFrame:
    """RMSE and R squared (about the scored rows' own mean) in one aggregation."""
    resid = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        F.sum(resid * resid).alias("_ss_res"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_ss_tot"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "rmse",
        (F.lit(1.0) - F.try_divide(F.col("_ss_res"), F.col("_ss_tot"))).alias("r2"),
        F.col("rows").cast("long").alias("rows"),
    )


# ---------------------------------------------------------------- classifier

PRICE_FEATURES = ("open", "high", "low", "close")
MAX_ITER = 100


@dataclass
class DirectionModel:
    model: LogisticRegressionModel
    labels: list[str]
    shares: list[float]  # of the labels among the training rows

    def terms(self, spark) -> DataFrame:
        """(direction, term, estimate) rows: intercept then one per price feature.

        A binomial fit models the class with index 1 against index 0, so the
        index-0 class carries zeros.
        """
        coef = self.model.coefficientMatrix.toArray()
        coef[:, 0] -= coef[:, 1:].sum(axis=1)  # from distances to the open back to prices
        intercepts = self.model.interceptVector.toArray()
        rows = []
        if self.model.numClasses == 2 and coef.shape[0] == 1:
            per_class = {0: ([0.0] * len(PRICE_FEATURES), 0.0), 1: (list(coef[0]), float(intercepts[0]))}
        else:
            per_class = {i: (list(coef[i]), float(intercepts[i])) for i in range(coef.shape[0])}
        for i, (weights, intercept) in per_class.items():
            label = self.labels[i]
            rows.append((label, "intercept", intercept))
            rows.extend((label, name, float(w)) for name, w in zip(PRICE_FEATURES, weights))
        return spark.createDataFrame(rows, "direction string, term string, estimate double")


def price_vector(df: DataFrame) -> DataFrame:
    """The open, and how far high, low and close lie from it.

    A linear model of these is one of the four prices too, but the prices of a
    bar are almost equal, and apart they need more steps to fit.
    """
    return df.withColumn("features", array_to_vector(F.array("open", *[F.col(c) - F.col("open") for c in PRICE_FEATURES[1:]])))


def _has_nan_price() -> Column:
    return F.greatest(*[F.isnan(c).cast("int") for c in PRICE_FEATURES]) == 1


def fit_direction(train: DataFrame, labels: list[str], index_col: str = "direction_index") -> DirectionModel:
    """Fit the unregularised logistic regression on indexed training rows.

    Rows with a NaN price carry no usable gradient and are left out of the
    fit (they are still scored).
    """
    usable = train.where(~_has_nan_price())
    counts = {int(r[index_col]): r["count"] for r in train.groupBy(index_col).count().collect()}
    shares = [counts.get(i, 0) / max(sum(counts.values()), 1) for i in range(len(labels))]
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=index_col,
        maxIter=MAX_ITER,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        family="auto",
    )
    model = lr.fit(price_vector(usable).select("features", index_col))
    return DirectionModel(model=model, labels=labels, shares=shares)


def predict_direction(model: DirectionModel, rows: DataFrame) -> DataFrame:
    """Score rows: probability array, prediction index and predicted_direction.

    Prices that are NaN tell nothing, so such rows get the training rows'
    shares of the labels.
    """
    scored = model.model.transform(price_vector(rows))
    labels = F.array(*[F.lit(x) for x in model.labels])
    shares = F.array(*[F.lit(x) for x in model.shares])
    likeliest = float(max(range(len(model.shares)), key=model.shares.__getitem__))
    return (
        scored.withColumn("probability", F.when(_has_nan_price(), shares).otherwise(vector_to_array("probability")))
        .withColumn("prediction", F.when(_has_nan_price(), F.lit(likeliest)).otherwise(F.col("prediction")))
        .withColumn("predicted_direction", F.element_at(labels, F.col("prediction").cast("int") + 1))
        .drop("features", "rawPrediction")
    )


def classification_accuracy(scored: DataFrame) -> DataFrame:
    """Share of rows whose predicted direction equals the label, and 1 minus it."""
    hit = (F.col("predicted_direction") == F.col("direction")).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy")).select(
        "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error")
    )
