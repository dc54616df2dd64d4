"""Reducing, pivoting, stacking and flattening tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, max_by, min_by, struct, when
from pyspark.sql.types import DataType, StructType

from areapulse.functions.columns import all_of, named


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row of each key that comes last in ``order``, in which only copies may tie.

    This is an aggregation, so a key with many rows shrinks before the shuffle.
    """
    rank = struct(*order) if len(order) > 1 else col(order[0])
    return frame.groupBy(*keys).agg(
        *(max_by(name, rank).alias(name) for name in frame.columns if name not in keys)
    )


def sum_by(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every other column per key, under its own name."""
    return frame.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in frame.columns if name not in keys)
    )


def pivot_mean(
    frame: DataFrame,
    index: Sequence[str],
    labels: str | Sequence[str],
    value: str,
    columns: Mapping[str, str | Sequence[str]],
) -> DataFrame:
    """Turn long rows into one row per ``index``, averaging repeats.

    ``columns`` maps each new column to its label, or to one label for each of several label columns.
    Rows that lack an index, label or value are left out, since an empty row would shift later lags.
    A row whose label is not asked for still keeps its index in the result.

    Conditional means need one shuffle, where ``GroupedData.pivot`` needs two.
    """
    label_columns = _as_list(labels)

    def mean_of(wanted: str | Sequence[str]) -> Column:
        matches = [
            col(name) == label
            for name, label in zip(label_columns, _as_list(wanted), strict=True)
        ]
        return avg(when(all_of(matches), col(value)))

    complete = frame.dropna(subset=[*index, *label_columns, value])
    return complete.groupBy(*index).agg(
        *(mean_of(wanted).alias(name) for name, wanted in columns.items())
    )


def transpose_matrix(
    cells: DataFrame,
    index: Sequence[str],
    line_name: str,
    line_order: str,
    value: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Turn the cells of cross-tabs into a row per former column and a column per named line.

    Empty cells keep their row. Where a name repeats, its first line counts.
    """
    return cells.groupBy(*index).agg(
        *(
            min_by(value, when(col(line_name) == wanted, col(line_order))).alias(name)
            for name, wanted in columns.items()
        )
    )


def union_by_name(frames: Sequence[DataFrame], ordinal: str | None = None) -> DataFrame:
    """Stack tables by column name, keeping repeats. Absent columns are null.

    With ``ordinal``, a column of that name tells which table each row came from.
    """
    if ordinal:
        frames = [
            frame.withColumn(ordinal, lit(number))
            for number, frame in enumerate(frames)
        ]
    return reduce(
        lambda stack, frame: stack.unionByName(frame, allowMissingColumns=True), frames
    )


def flatten_structs(frame: DataFrame) -> DataFrame:
    """Replace nested objects, at any depth, by columns with dotted names such as ``Status.Code``."""

    def leaves(value: Column, name: str, kind: DataType) -> list[Column]:
        if not isinstance(kind, StructType):
            return [value.alias(name)]
        return [
            leaf
            for field in kind
            for leaf in leaves(
                value[field.name], f"{name}.{field.name}", field.dataType
            )
        ]

    return frame.select(
        [
            leaf
            for top in frame.schema
            for leaf in leaves(named(top.name), top.name, top.dataType)
        ]
    )


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
