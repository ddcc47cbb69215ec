"""Column expressions for formatting Markdown tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, format_string, lit, when
from pyspark.sql.types import DataType, FractionalType


def format_table_cell(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, using two decimals for fractional types and NULL for nulls."""
    if isinstance(data_type, FractionalType):
        text = format_string("%.2f", value.cast("double"))
    else:
        text = value.cast("string")
    return when(value.isNull(), "NULL").otherwise(text)


def format_table_row(cells: Iterable[Column]) -> Column:
    """Format cells as a Markdown table row, such as ``| a | b |``."""
    return concat(lit("| "), concat_ws(" | ", *cells), lit(" |"))
