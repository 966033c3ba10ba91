"""Regression on high-cardinality categorical features, such as agents and stations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.functions.columns import round_for_exact_sum, alias_columns, zero_if_null
from ringdesk.operators.joins import lookup
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore

# Smoothing: shrink each level's mean by adding this many pseudo-observations at the global mean.
PRIOR_ROWS = 20
# L2 regularisation keeps the weights well defined when factors are collinear or constant.
RIDGE = 1e-3
# Round weights so that they do not depend on the floating-point summation order across tasks.
WEIGHT_DECIMALS = 6

LEVELS_TABLE = Table(
    "levels", {"factor": "string", "level": "string", "n": "bigint", "total": "double"}
)


@dataclass(frozen=True)
class FactorModel:
    """Linear or logistic regression on categorical factors with smoothed target encoding.

    Level statistics stay in a distributed table and are never collected on a single machine.
    Unseen levels fall back to the global mean.
    """

    levels: DataFrame
    mean: float
    intercept: float
    weights: Mapping[str, float]
    logistic: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        factors: Sequence[str],
        *,
        logistic: bool = False,
    ) -> FactorModel:
        """Fit a linear regression, or a logistic regression on a 0/1 target if `logistic` is set.

        `df` is scanned twice.
        """
        label = round_for_exact_sum(target.cast("double"), 10).alias("label")
        df = df.select(label, *(F.col(name).cast("string") for name in factors))
        label_bounds = alias_columns(low=F.min("label"), high=F.max("label"))
        levels = materialize(
            df.unpivot("label", list(factors), "factor", "level")
            .groupBy("factor", "level")
            .agg(*alias_columns(n=F.count("*"), total=F.sum("label")), *label_bounds)
        )
        global_mean = zero_if_null(F.sum("total") / F.sum("n"))
        mean, has_variance = levels.agg(
            global_mean, F.min("low") < F.max("high")
        ).first()
        model = cls(levels, mean, mean, dict.fromkeys(factors, 0.0), logistic=False)
        if not has_variance:
            return model
        # Use leave-one-out encoding, or target leakage would make rare levels look predictive.
        encoded = materialize(
            model._encode(df, leave_out=F.col("label")).drop(*factors)
        )
        assembler = VectorAssembler(
            inputCols=[f"_{f}" for f in factors], outputCol="features"
        )
        regression = (LogisticRegression if logistic else LinearRegression)(
            regParam=RIDGE
        )
        fitted = regression.fit(assembler.transform(encoded))
        coefficients = (fitted.intercept, *fitted.coefficients)
        intercept, *weights = (
            round(float(value), WEIGHT_DECIMALS) for value in coefficients
        )
        return replace(
            model,
            intercept=intercept,
            weights=dict(zip(factors, weights)),
            logistic=logistic,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as `output_col`. `df` must contain the factor columns."""
        terms = (
            weight * F.col(f"_{factor}") for factor, weight in self.weights.items()
        )
        linear_predictor = sum(terms, F.lit(self.intercept))
        prediction = (
            1 / (1 + F.exp(-linear_predictor)) if self.logistic else linear_predictor
        )
        return self._encode(df).select(*df.columns, prediction.alias(output_col))

    def save(self, path: str) -> None:
        """Save the model atomically; readers see the previous version until the commit."""
        store = TableStore(self.levels.sparkSession, path)
        store.replace(LEVELS_TABLE, self.levels)
        store.notes["model"] = {
            key: value for key, value in vars(self).items() if key != "levels"
        }
        store.commit()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        store = TableStore(spark, path)
        if "model" not in store.notes:
            raise FileNotFoundError(f"no model is stored under {path}")
        return cls(store.read(LEVELS_TABLE), **store.notes["model"])

    def _encode(self, df: DataFrame, leave_out: Column | None = None) -> DataFrame:
        count, total = F.col("n"), F.col("total")
        if leave_out is not None:
            count, total = count - 1, total - leave_out
        deviation = zero_if_null((total - count * self.mean) / (count + PRIOR_ROWS))
        encoded = df
        for factor in self.weights:
            level = F.col(factor).cast("string").alias("level")
            keyed = encoded.select("*", level)
            levels = self.levels.filter(F.col("factor") == factor)
            joined = lookup(keyed, levels, ["level"], profile=df.select(level))
            encoded = joined.select(*encoded.columns, deviation.alias(f"_{factor}"))
        return encoded
