"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from faresift.llm.arrays import text_slices
from faresift.session import register_module_by_value

register_module_by_value(__name__)

MAX_BROADCAST_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 32


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def sanitize_text(name: str) -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply `func` to non-null texts as an Arrow UDF, in slices of about one megabyte."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [func(texts[row_slice]) for row_slice in text_slices(texts)]
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_in_slices, from_arrow_type(return_type))(text)


def with_expensive_columns(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns that are expensive to compute, replacing any with the same names.

    They are wrapped in a generator so that the optimizer does not recompute them for each filter.
    """
    other_columns = [
        column(name) for name in df.columns if name.lower() not in expressions
    ]
    values = struct(*(value.alias(name) for name, value in expressions.items()))
    return df.select(*other_columns, inline(array(values)))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with an operator's own columns."""
    return struct(*map(column, df.columns)).alias("row")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table estimated to fit in `MAX_BROADCAST_BYTES`.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    row_text = concat_ws("", *(column(name).cast("string") for name in df.columns))
    n_bytes = (
        df.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df
