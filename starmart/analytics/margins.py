"""Models of the effect of discounts on margins and losses."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_date_key
from starmart.model import CATEGORY_PATH, DIM_PRODUCT
from starmart.operators.star import read_order_lines, with_attributes
from starmart.sources.scratch import resolve_output_dir, save
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def discount_margin_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress margin on discount per sub-category and compute the break-even discount."""
    warehouse = Warehouse.open(spark, source)
    discount_varies = "min(discount) < max(discount)"
    return (
        with_attributes(
            read_order_lines(warehouse).filter("sales > 0"), warehouse, CATEGORY_PATH
        )
        # Integers convert to doubles exactly, so equal margins stay equal and give a zero slope.
        .withColumn("margin", F.expr("double(profit * 10000) / double(sales * 10000)"))
        .groupBy(*CATEGORY_PATH)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(
                f"if({discount_varies}, regr_intercept(margin, discount), NULL) AS intercept"
            ),
            F.expr(
                f"if({discount_varies}, regr_slope(margin, discount), NULL) AS slope"
            ),
        )
        .withColumn(
            "break_even_discount", F.expr("if(slope < 0, -intercept / slope, NULL)")
        )
    )


# The feature hierarchy for loss rates, from coarse to fine, and the smoothing prior: the line count
# at which a group's observed rate has the same weight as its parent group's rate.
_FEATURES = ("discount", "markup_band", "sub_category")
_PRIOR_LINES = 10

# Markups are binned into 2% bands, clipped at +/-30%. Lines with unknown cost get a separate band.
_BAND_WIDTH = 0.02
_OUTER_BAND = 15
_UNKNOWN_BAND = 99


def _markup_band(unit_cost: str) -> Column:
    expected_cost = f"(quantity * {unit_cost})"
    band = f"floor(try_divide(double(sales) - {expected_cost}, abs({expected_cost})) / {_BAND_WIDTH})"
    clipped_band = f"greatest(least({band}, {_OUTER_BAND}), -{_OUTER_BAND})"
    return F.expr(f"nvl2({band}, {clipped_band}, {_UNKNOWN_BAND})")


@dataclass(frozen=True)
class LossModel:
    """Predicts the probability that an order line makes a loss, using historical product costs.

    ``products`` holds each product's sub-category, total cost and total units, which give a line's
    expected markup. ``rates`` holds observed loss counts rolled up by discount, markup band and
    sub-category. Both contain only exact sums, so training is deterministic.
    """

    products: DataFrame
    rates: DataFrame

    @classmethod
    def train(cls, lines: DataFrame, dim_product_df: DataFrame, model_dir: str) -> None:
        """Fit the model to order lines and the product dimension, and save it in ``model_dir``."""
        lines = lines.selectExpr(
            "*", "abs(sales - profit) AS cost", "abs(int(quantity)) AS units"
        )
        totals = [F.sum(name).alias(f"total_{name}") for name in ("cost", "units")]
        # Spark cannot split a skewed product key across two consecutive joins, so combine the
        # product attributes first and join them to the lines once.
        products_df = (
            lines.groupBy("product_key")
            .agg(*totals)
            .join(
                dim_product_df.select("product_key", "sub_category"),
                "product_key",
                "full",
            )
        )
        products_df = save(products_df, f"{model_dir}/products")
        # Leave-one-out: exclude each line's own cost, as it will also be excluded at scoring time.
        band = _markup_band(
            "try_divide(double(total_cost - cost), total_units - units)"
        )
        rates_df = (
            lines.join(products_df, "product_key")
            .withColumn("markup_band", band)
            .rollup(*_FEATURES)
            .agg(
                F.expr(f"{len(_FEATURES)} - bit_count(grouping_id()) AS depth"),
                F.expr("count(*) AS seen"),
                F.expr("count_if(profit < 0) AS lost"),
            )
        )
        save(rates_df, f"{model_dir}/rates")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LossModel:
        """Load a model saved by ``train``."""
        return cls(
            spark.read.parquet(f"{model_dir}/products"),
            spark.read.parquet(f"{model_dir}/rates"),
        )

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``loss_probability`` and ``baseline``, the loss rate for the line's discount."""
        band = _markup_band("try_divide(double(total_cost), total_units)")
        scored_df = lines.join(self.products, "product_key", "left").withColumn(
            "markup_band", band
        )
        overall_row = self.rates.filter("depth = 0").selectExpr("lost / seen").first()
        probability = overall_rate = F.lit(overall_row and overall_row[0]).cast(
            "double"
        )
        for depth in range(1, len(_FEATURES) + 1):
            join_keys = list(_FEATURES[:depth])
            counts_df = self.rates.filter(f"depth = {depth}").selectExpr(
                *join_keys, f"seen AS seen_{depth}", f"lost AS lost_{depth}"
            )
            scored_df = scored_df.join(counts_df, join_keys, "left")
            loss_count, line_count = (
                F.expr(f"coalesce({name}_{depth}, 0)") for name in ("lost", "seen")
            )
            probability = (loss_count + _PRIOR_LINES * probability) / (
                line_count + _PRIOR_LINES
            )
        return scored_df.select(
            *lines.columns,
            probability.alias("loss_probability"),
            F.coalesce(F.expr("lost_1 / seen_1"), overall_rate).alias("baseline"),
        )


def loss_line_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2017, 1, 1),
) -> DataFrame:
    """Train a loss classifier on order lines placed before ``cutoff`` and score the later lines.

    Writes ``model``, ``scores`` and ``evaluation`` under ``target``. The evaluation holds the mean
    squared error of the model and of the baseline.
    """
    warehouse = Warehouse.open(spark, source)
    output_dir = resolve_output_dir(spark, target)
    lines = read_order_lines(warehouse)
    is_before_cutoff = F.col("order_date_key") < to_date_key(cutoff)
    LossModel.train(
        lines.filter(is_before_cutoff),
        warehouse.read(DIM_PRODUCT),
        f"{output_dir}/model",
    )

    holdout_df = (
        lines.filter(~is_before_cutoff)
        .withColumn("is_loss", F.expr("profit < 0"))
        .drop("profit")
    )
    scored_df = LossModel.load(spark, f"{output_dir}/model").score(holdout_df)
    columns = ["order_line_key", "is_loss", "loss_probability", "baseline"]
    saved_scores_df = save(scored_df.select(columns), f"{output_dir}/scores")
    evaluation_df = saved_scores_df.selectExpr(
        "avg(pow(loss_probability - int(is_loss), 2)) AS model_error",
        "avg(pow(baseline - int(is_loss), 2)) AS baseline_error",
    )
    log.info("Loss model: %s", save(evaluation_df, f"{output_dir}/evaluation").first())
    return saved_scores_df.drop("baseline")
