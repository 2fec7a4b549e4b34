"""Control over where and how often rows are computed."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# What a value takes apart from any text or elements in it, and what a sort adds to each row.
_VALUE_BYTES, _ROW_BYTES = 8, 24


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Give every core a share of a scan that is too small to be split by itself.

    Meant for inputs whose rows are expensive to process: a few megabytes of Parquet can hold
    many seconds of parsing. A scan with enough partitions is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, key)
        if scan.rdd.getNumPartitions() * 2 <= cores
        else scan
    )


def estimate_memory_bytes(frame: DataFrame) -> int:
    """About how much memory it takes to sort all the rows, found by reading them once.

    The size of files or of a shuffle doesn't tell, since similar rows compress many times over.
    """
    numbered = frame.toDF(*(f"_{place}" for place in range(len(frame.columns))))
    values = (
        _estimate_value_bytes(F.col(column.name), column.dataType)
        for column in numbered.schema
    )
    return numbered.agg(F.sum(sum(values, F.lit(_ROW_BYTES)))).first()[0] or 0


def with_column_computed_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, whatever later steps do with it.

    Catalyst copies the expression of an ordinary derived column into every filter that it pushes
    down, which would parse a document several times. It does not look inside a generator.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """All rows of the frames, repeats included, with columns matched by name."""
    return reduce(lambda upper, lower: upper.unionByName(lower, fill_missing), frames)


def union_all_tagged(
    frames: dict[str, DataFrame], tag: str, fill_missing: bool = False
) -> DataFrame:
    """Like :func:`stack`, with a first column ``tag`` that names the frame a row came from."""
    tagged = (
        frame.select(F.lit(name).alias(tag), "*") for name, frame in frames.items()
    )
    return union_all(tagged, fill_missing)


def split_by_time(frame: DataFrame, time: str, n_batches: int) -> list[DataFrame]:
    """Cut a frame into consecutive periods of equal length that together hold all its rows."""
    # The bounds travel as text, which no time zone can shift.
    first, last = F.min(time), F.max(time)
    cuts = [first + (last - first) * step / n_batches for step in range(1, n_batches)]
    (bounds,) = frame.groupBy().agg(F.array(*cuts).cast("array<string>")).first()
    batches = []
    for bound in filter(None, bounds):
        earlier = F.col(time) < F.lit(bound).cast(frame.schema[time].dataType)
        batches.append(frame.filter(earlier))
        frame = frame.filter(~earlier | F.col(time).isNull())
    return [*batches, frame]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    nothing = F.lit(0).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        content = F.octet_length(value).cast("bigint")
    elif isinstance(data_type, StructType):
        content = sum(
            (_estimate_value_bytes(value[it.name], it.dataType) for it in data_type),
            nothing,
        )
    elif isinstance(data_type, ArrayType):
        element = data_type.elementType
        content = F.aggregate(
            value, nothing, lambda total, it: total + _estimate_value_bytes(it, element)
        )
    elif isinstance(data_type, MapType):
        keys = _estimate_value_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        content = keys + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return F.lit(_VALUE_BYTES)
    return F.zeroifnull(content) + _VALUE_BYTES
