"""Column rules applied to source tables before they are written as replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.text import as_text
from lakesync.functions.times import offset_to_local as _offset_to_local


def select_columns(df: DataFrame, exprs=None) -> DataFrame:
    """Keep an allow-list of columns or SQL expressions; all columns when None."""
    if not exprs:
        return df
    return df.selectExpr(*exprs)


def fill_default(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL with a constant per column, keeping the column names."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text, the way a cast to string prints it; NULL stays NULL."""
    return df.select([as_text(F.col(f"`{c}`")).alias(c) for c in df.columns])


def pin_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Force named columns to the given type (for example keep an id as text)."""
    return df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in types.items()})


def offset_to_local(df: DataFrame, cols) -> DataFrame:
    """Replace offset date-time text with the local wall-clock time it shows."""
    return df.withColumns({c: _offset_to_local(F.col(f"`{c}`")) for c in cols})


def project_nested(df: DataFrame, paths) -> DataFrame:
    """Select columns and dotted struct paths; a path's leaf becomes the name."""
    return df.select([F.col(p).alias(p.split(".")[-1]) for p in paths])
