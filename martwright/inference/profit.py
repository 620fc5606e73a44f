"""Estimate missing profits from sales and discount amount, with one model per subcategory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import is_finite
from martwright.model import FACT_COLUMNS, FACTS, PRODUCT, SUBCATEGORY
from martwright.operators.joins import join_dimension_attributes, lookup
from martwright.sources.warehouse import Warehouse

PROFIT_MODEL = "profit_model"
ESTIMATED_PROFITS = "estimated_profits"

_HAS_INPUTS = f"{is_finite('sales')} AND {is_finite('discount_amount')}"
_PROFIT_ESTIMATE_EXPR = "sales_weight * sales + discount_weight * discount_amount"


def fit_weights(training_df: DataFrame, group_col: str) -> DataFrame:
    """Fit a ridge regression of profit per group, with no intercept and an L2 penalty of 1.

    The 2x2 normal equations need five sums per group and are solved with Cramer's rule.
    """
    sums_df = training_df.groupBy(group_col).agg(
        F.expr("count(*) AS training_rows"),
        F.expr("sum(sales * sales) AS ss"),
        F.expr("sum(sales * discount_amount) AS sd"),
        F.expr("sum(discount_amount * discount_amount) AS dd"),
        F.expr("sum(sales * profit) AS sp"),
        F.expr("sum(discount_amount * profit) AS dp"),
    )
    # Add the regularization terms separately so they are not lost to floating-point cancellation.
    determinant = "(greatest(ss * dd - sd * sd, 0) + ss + dd + 1)"
    return sums_df.selectExpr(
        group_col,
        "training_rows",
        f"((sp * dd - dp * sd) + sp) / {determinant} AS sales_weight",
        f"((dp * ss - sp * sd) + dp) / {determinant} AS discount_weight",
    )


def fit_profit_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit the models, write estimates for missing profits, and return the weights and RMSE.

    Estimates are written to a separate table so the fact table holds only source values. RMSE is
    computed from the residuals, as deriving it from the sums loses precision for a close fit.
    """
    warehouse = Warehouse(spark, source).branch(target)
    group_col = SUBCATEGORY.label
    facts_df = join_dimension_attributes(
        warehouse.read(FACTS), warehouse.dimension, [PRODUCT, SUBCATEGORY]
    )
    training_df = facts_df.filter(f"{_HAS_INPUTS} AND {is_finite('profit')}")
    weights_df = warehouse.replace(
        "fit profit model", PROFIT_MODEL, fit_weights(training_df, group_col)
    )

    missing_profit_df = facts_df.filter(f"{_HAS_INPUTS} AND profit IS NULL")
    estimates_df = lookup(
        missing_profit_df, weights_df, group_col, how="inner", null_safe=True
    ).selectExpr(*FACT_COLUMNS, f"{_PROFIT_ESTIMATE_EXPR} AS estimated_profit")
    warehouse.replace(
        "estimate profits", ESTIMATED_PROFITS, estimates_df.drop("profit")
    )

    rmse_df = (
        lookup(training_df, weights_df, group_col, how="inner", null_safe=True)
        .groupBy(group_col)
        .agg(F.expr(f"sqrt(avg(pow(profit - ({_PROFIT_ESTIMATE_EXPR}), 2))) AS rmse"))
    )
    return lookup(weights_df, rmse_df, group_col, null_safe=True)
