"""Schema-driven typing of raw export text into core tables, and its audit.

``type_table`` is a single narrow projection (no shuffle): each column follows
its declared rule, and a value the rule rejects raises inside the task, so the
table's write fails as a whole. ``rejected_values`` applies the same rules as
predicates and returns the offending values instead of failing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import timestamps as ts


def _acceptance(col: schemas.Column, raw: Column) -> Column:
    """True when the raw text is acceptable for the column's rule."""
    blank = raw == ""
    if col.kind == schemas.UINT:
        ok = ts.is_valid_uint(raw, col.max_value)
    elif col.kind == schemas.DOUBLE:
        ok = ts.is_valid_double(raw)
    elif col.kind == schemas.TIMESTAMP:
        ok = ts.is_valid_timestamp(raw)
    else:
        return F.lit(True)
    if col.required:
        return ok
    return blank | ok


def _parsed(col: schemas.Column, raw: Column) -> Column:
    if col.kind == schemas.UINT:
        return ts.parse_uint(raw, col.max_value).cast(col.spark_type)
    if col.kind == schemas.DOUBLE:
        return ts.parse_double(raw)
    if col.kind == schemas.TIMESTAMP:
        return ts.parse_timestamp(raw)
    raise ValueError(col.kind)


def typed_column(table: schemas.Table, col: schemas.Column, raw: Column | None = None) -> Column:
    """The core value of one column, raising on a value its rule rejects.

    The value is parsed once; ``raise_error`` sits in the second branch of a
    ``coalesce`` and runs only for a rejected value.
    """
    raw = F.col(col.name) if raw is None else raw
    if col.kind == schemas.TEXT:
        out = raw
    elif col.kind == schemas.TEXT_OPT:
        out = F.nullif(raw, F.lit(""))
    else:
        error = F.raise_error(
            F.concat(F.lit(f"{table.name}.{col.name}: value rejected by its typing rule: '"), raw, F.lit("'"))
        )
        out = F.coalesce(_parsed(col, raw), error.cast(col.spark_type))
        if not col.required:
            out = F.when(raw == "", F.lit(None).cast(col.spark_type)).otherwise(out)
    return out.cast(col.spark_type).alias(col.core_name)


def type_table(raw: DataFrame, table: schemas.Table) -> DataFrame:
    """Core form of a raw table: one row per raw row, columns typed and renamed as declared."""
    return raw.select(*[typed_column(table, c) for c in table.core_columns])


def rejected_values(raw: DataFrame, table: schemas.Table) -> DataFrame:
    """Every raw value of ``table`` that its core rule rejects.

    One output row per rejected occurrence with table_name, column_name,
    row_key (the row's first column) and the raw value verbatim. The scan is
    narrow: one projection that packs the checked columns into an array and
    explodes only the rejected ones.
    """
    checked = [c for c in table.core_columns if c.is_typed]
    if not checked:
        return raw.sparkSession.createDataFrame(
            [], "table_name string, column_name string, row_key string, raw_value string"
        )
    key = table.staging_columns[0]
    cells = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col(c.name).alias("raw_value"),
                (~_acceptance(c, F.col(c.name))).alias("rejected"),
            )
            for c in checked
        ]
    )
    exploded = raw.select(F.col(key).alias("row_key"), F.explode(F.filter(cells, lambda x: x["rejected"])).alias("cell"))
    return exploded.select(
        F.lit(table.name).alias("table_name"),
        F.col("cell.column_name").alias("column_name"),
        F.col("row_key"),
        F.col("cell.raw_value").alias("raw_value"),
    )


def rejected_values_all(raws: dict[str, DataFrame]) -> DataFrame:
    """Union of ``rejected_values`` over every export table present in ``raws``."""
    parts = [rejected_values(raws[t.name], t) for t in schemas.EXPORT_TABLES if t.name in raws]
    return reduce(DataFrame.unionByName, parts)
