"""Evaluate model predictions on holdout data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from areapulse.run import Run


def compute_holdout_errors(predictions: DataFrame, prediction_col: str) -> DataFrame:
    """Return one row of model and baseline MAE and RMSE, over rows that have both ``actual`` and ``baseline``."""
    errors = {
        "model": col(prediction_col) - col("actual"),
        "baseline": col("baseline") - col("actual"),
    }
    return predictions.dropna(subset=["actual", "baseline"]).agg(
        count("*").alias("scored_rows"),
        *(avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()),
        *(
            sqrt(avg(error * error)).alias(f"{name}_rmse")
            for name, error in errors.items()
        ),
    )


def write_and_evaluate_predictions(
    run: Run, table_name: str, predictions: DataFrame, prediction_col: str
) -> DataFrame:
    """Write predictions, report model and baseline holdout errors, and return the stored table."""
    stored_df = run.table(table_name).replace(predictions).read()
    run.report(
        f"{table_name}_errors", compute_holdout_errors(stored_df, prediction_col)
    )
    return stored_df
