"""Day-ahead models of each node's hourly price and the probability that it is negative.

Both start from an hour-of-day baseline and learn the persistence of two kinds of recent deviation:
the market mean from the baseline price, and the node's price from the market mean. Features use
only earlier local days, so a node with no history falls back to the market-level forecast.
"""

from __future__ import annotations

import json
import logging
import uuid
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from datetime import datetime, time, timedelta
from typing import ClassVar, Self
from zoneinfo import ZoneInfo

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    sequence,
    unix_date,
    weekday,
)

from gridmarket.edition import CURRENT_PERIOD
from gridmarket.functions import clock
from gridmarket.functions.numeric import coalesce_zero
from gridmarket.market import MARKET_ZONE
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.prices import HOURS_PER_DAY, in_bounds_interval_prices
from gridmarket.periods import DateLike, as_date, as_wall_clock
from gridmarket.session import resolve_output_dir, stage
from gridmarket.sources.filesystem import FileSystem
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import Source, open_source

log = logging.getLogger(__name__)

# Lookback window in days for each deviation feature. None means all history.
MARKET_LOOKBACK_DAYS = {"market_1d": 1, "market_7d": 7, "market_28d": 28}
NODE_LOOKBACK_DAYS = {"node_1d": 1, "node_7d": 7, "node_ever": None}
DEVIATION_FEATURES = [*MARKET_LOOKBACK_DAYS, *NODE_LOOKBACK_DAYS]


@dataclass(frozen=True)
class TypicalDay:
    """Mean price and share of negative prices by local hour of day, across all nodes."""

    price: list[float]
    negative_share: list[float]

    @classmethod
    def learn(cls, prices: DataFrame) -> TypicalDay | None:
        """Fit the baseline, imputing missing hours with overall means. ``None`` if no prices."""
        hourly_stats = (
            prices.withColumn("hour", clock.local_hour("ts_utc"))
            .rollup("hour")
            .agg(avg("lmp"), avg((col("lmp") < 0).cast("double")))
        )
        by_hour = {
            hour: stats for hour, *stats in hourly_stats.dropna(thresh=2).collect()
        }
        if not by_hour:
            return None
        return cls(
            *map(
                list,
                zip(*(by_hour.get(h, by_hour[None]) for h in range(HOURS_PER_DAY))),
            )
        )


def _shrunk_trailing_mean(
    deviation: Column, weight: Column, keys: list[str], days: int | None
) -> Column:
    """Return the weighted mean deviation over earlier days, shrunk towards 0 for small samples."""
    window = Window.partitionBy(*keys).orderBy("day")
    window = window.rangeBetween(-days if days else Window.unboundedPreceding, -1)
    return coalesce_zero(
        F.sum(deviation * weight).over(window) / (1 + F.sum(weight).over(window))
    )


def with_features(prices: DataFrame, hourly_baseline: TypicalDay) -> DataFrame:
    """Add features to a DataFrame with one row per ``node`` and ``ts_utc``. ``lmp`` may be null."""
    day = clock.local_date("ts_utc")
    df = prices.withColumns({"hour": clock.local_hour("ts_utc"), "day": unix_date(day)})
    typical_price = get(lit(hourly_baseline.price), "hour")
    typical_share = get(lit(hourly_baseline.negative_share), "hour")

    market_deviation = col("level") - typical_price
    node_deviation = col("lmp") - col("level")
    market_features = {
        name: _shrunk_trailing_mean(market_deviation, col("n_nodes"), ["hour"], days)
        for name, days in MARKET_LOOKBACK_DAYS.items()
    }
    node_features = {
        name: _shrunk_trailing_mean(
            node_deviation, col("lmp").isNotNull().cast("int"), ["node", "hour"], days
        )
        for name, days in NODE_LOOKBACK_DAYS.items()
    }
    market_df = (
        df.groupBy("hour", "day")
        .agg(avg("lmp").alias("level"), count("lmp").alias("n_nodes"))
        .withColumns(market_features)
    )
    return (
        df.join(market_df, ["hour", "day"])
        .withColumns(node_features)
        .select(
            *prices.columns,
            *DEVIATION_FEATURES,
            (weekday(day) >= 5).alias("weekend"),
            typical_price.alias("typical_price"),
            typical_share.alias("typical_share"),
            F.log((typical_share + 0.001) / (1.001 - typical_share)).alias(
                "typical_odds"
            ),
        )
    )


@dataclass(frozen=True)
class HourlyModel(ABC):
    """A fitted model that adds the ``output`` column and is benchmarked against ``baseline``."""

    output: ClassVar[str]
    baseline: ClassVar[str]

    typical: TypicalDay
    stages: PipelineModel

    @classmethod
    @abstractmethod
    def fit(cls, hourly_baseline: TypicalDay, train_df: DataFrame) -> Self:
        """Fit the model to rows from ``with_features``."""

    @staticmethod
    @abstractmethod
    def loss(prediction: Column) -> Column:
        """Return the per-row loss of a prediction, given the actual ``lmp``."""

    @abstractmethod
    def _estimate(self) -> Column:
        """Derive the prediction from the columns added by the fitted pipeline."""

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the ``output`` column to rows from ``with_features``."""
        # Round away floating-point noise that depends on task completion order.
        prediction = F.round(self._estimate(), 4).alias(self.output)
        return self.stages.transform(features_df).select(
            *features_df.columns, prediction
        )

    def predict_day(self, history: DataFrame, day: DateLike) -> DataFrame:
        """Predict each hour of a local day for every node in a table of ``interval_prices``."""
        start, end = (
            clock.timestamp_literal(
                datetime.combine(local_date, time.min, ZoneInfo(MARKET_ZONE))
            )
            for local_date in (as_date(day), as_date(day) + timedelta(days=1))
        )
        hours = sequence(start, clock.add_minutes(end, -60), expr("INTERVAL 1 HOUR"))
        past_df = history.filter(col("ts_utc") < start)
        future_df = (
            past_df.select("node").distinct().withColumn("ts_utc", explode(hours))
        )
        features_df = with_features(union_by_name([past_df, future_df]), self.typical)
        predictions = self.score(features_df.filter(col("ts_utc") >= start))
        return predictions.select("node", "ts_utc", self.output)

    def save(self, spark: SparkSession, path: str) -> None:
        self.stages.save(f"{path}/stages")
        baseline_json = json.dumps(asdict(self.typical))
        FileSystem(spark, path).create(
            f"{path}/typical_day.json", baseline_json.encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        baseline_fields = json.loads(
            FileSystem(spark, path).read(f"{path}/typical_day.json")
        )
        return cls(TypicalDay(**baseline_fields), PipelineModel.load(f"{path}/stages"))

    @classmethod
    def backtest_scores(cls, spark: SparkSession, target: str) -> Table:
        """Return the latest backtest's ``model_error``, ``baseline_error`` and ``model_path``."""
        return Table(spark, f"{target}/{cls.output}/scores")


def _fit_pipeline(
    estimator: Estimator, extra_features: list[str], label: Column, df: DataFrame
) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=[*DEVIATION_FEATURES, *extra_features], outputCol="features"
    )
    return Pipeline(stages=[assembler, estimator]).fit(df.withColumn("label", label))


class PriceModel(HourlyModel):
    """Ridge regression of the price's deviation from the baseline, scored by absolute error."""

    output = "predicted_lmp"
    baseline = "typical_price"

    @classmethod
    def fit(cls, hourly_baseline: TypicalDay, train_df: DataFrame) -> Self:
        estimator = LinearRegression(regParam=0.1, solver="normal")
        label = col("lmp") - col("typical_price")
        return cls(
            hourly_baseline, _fit_pipeline(estimator, ["weekend"], label, train_df)
        )

    @staticmethod
    def loss(prediction: Column) -> Column:
        return F.abs(prediction - col("lmp"))

    def _estimate(self) -> Column:
        return col("typical_price") + col("prediction")


class NegativePriceModel(HourlyModel):
    """Logistic regression classifier for negative prices, evaluated by Brier score."""

    output = "probability"
    baseline = "typical_share"

    @classmethod
    def fit(cls, hourly_baseline: TypicalDay, train_df: DataFrame) -> Self:
        estimator = LogisticRegression(regParam=0.003, tol=1e-4, family="binomial")
        label = (col("lmp") < 0).cast("double")
        return cls(
            hourly_baseline,
            _fit_pipeline(
                estimator, ["typical_price", "typical_odds"], label, train_df
            ),
        )

    @staticmethod
    def loss(prediction: Column) -> Column:
        return (prediction - (col("lmp") < 0).cast("double")) ** 2

    def _estimate(self) -> Column:
        return vector_to_array(col("probability"))[1]


def backtest(
    spark: SparkSession,
    source: Source,
    model_cls: type[HourlyModel],
    target: str | None = None,
    cutoff: DateLike = CURRENT_PERIOD.start,
) -> DataFrame:
    """Train on the local days before ``cutoff``, save the model, and score the remaining days.

    The mean errors of the model and its baseline are logged, and written with the model's path
    to ``model_cls.backtest_scores``.
    """
    target = resolve_output_dir(spark, target, "backtest")
    cleaned_prices = open_source(spark, source).cleaned("energy_prices", "da")
    prices = stage(in_bounds_interval_prices(cleaned_prices))
    is_test = clock.local_time_at_or_after(
        col("ts_utc"), as_wall_clock(as_date(cutoff))
    )
    hourly_baseline = TypicalDay.learn(prices.filter(~is_test))
    if hourly_baseline is None and prices.isEmpty():
        return prices.withColumn(model_cls.output, lit(None).cast("double"))
    if hourly_baseline is None:
        raise ValueError(
            f"there are no day-ahead prices before {as_date(cutoff)} to learn from"
        )

    features_df = stage(with_features(prices, hourly_baseline))
    model = model_cls.fit(hourly_baseline, features_df.filter(~is_test))
    model_path = f"{target}/{model_cls.output}/model-{uuid.uuid4().hex[:8]}"
    model.save(spark, model_path)

    predictions = model.score(features_df.filter(is_test))
    scores = model_cls.backtest_scores(spark, target)
    scores.replace(
        predictions.agg(
            avg(model_cls.loss(col(model_cls.output))).alias("model_error"),
            avg(model_cls.loss(col(model_cls.baseline))).alias("baseline_error"),
            lit(model_path).alias("model_path"),
        )
    )
    log.info("backtest of %s: %s", model_cls.__name__, scores.read().first().asDict())
    return predictions


def day_ahead_price_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: DateLike = CURRENT_PERIOD.start,
) -> DataFrame:
    """Train and save a ``PriceModel``, and backtest its one-day-ahead forecasts."""
    predictions = backtest(spark, source, PriceModel, target, cutoff)
    return predictions.select(
        "node", "ts_utc", col("lmp").alias("actual_lmp"), "predicted_lmp"
    )


def negative_price_classifier(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: DateLike = CURRENT_PERIOD.start,
) -> DataFrame:
    """Train and save a ``NegativePriceModel``, and backtest its one-day-ahead probabilities."""
    predictions = backtest(spark, source, NegativePriceModel, target, cutoff)
    return predictions.select(
        "node", "ts_utc", (col("lmp") < 0).alias("is_negative"), "probability"
    )
