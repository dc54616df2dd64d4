"""Annual trade balances by port."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when, year

from areapulse.functions.columns import any_of
from areapulse.functions.numbers import from_thousands
from areapulse.operators.skew import join_skew_aware
from areapulse.plans.trade import DIRECTIONS, build_direction_filters
from areapulse.session import materialize
from areapulse.sources.observations import (
    ALL_CARGO,
    CARGO,
    get_current_values,
    read_observations,
)


def compute_trade_balances(cargo: DataFrame) -> DataFrame:
    """Compute exports, imports, trade balance and share of the economy's exports per port and calendar year."""
    filters = build_direction_filters(DIRECTIONS, since=None)
    yearly = materialize(
        cargo.filter(any_of(filters.values()))
        .groupBy("economy_id", "label2", "obs_date")
        .agg(
            *(
                avg(when(condition, col("obs_value"))).alias(direction)
                for direction, condition in filters.items()
            )
        )
        .groupBy(
            "economy_id",
            col("label2").alias("port_name"),
            year("obs_date").alias("trade_year"),
        )
        .agg(
            *(
                from_thousands(F.sum(direction)).alias(direction)
                for direction in DIRECTIONS
            )
        )
    )
    is_total = col("port_name") == ALL_CARGO
    totals = yearly.filter(is_total).select(
        "economy_id", "trade_year", col("exports").alias("all_exports")
    )
    return join_skew_aware(
        yearly.filter(~is_total),
        totals,
        ["economy_id", "trade_year"],
        "port_name",
        "left",
    ).select(
        *yearly.columns,
        (col("exports") - col("imports")).alias("balance"),
        try_divide("exports", "all_exports").alias("export_share"),
    )


def port_trade_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each port's annual exports, imports, trade balance and share of the economy's exports."""
    return compute_trade_balances(
        get_current_values(read_observations(spark, input_dir), CARGO)
    )
