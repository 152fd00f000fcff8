"""Lookup tables that choose a join strategy from their measured size rather than Spark's estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from marketlake.session import materialize

BROADCAST_LIMIT_SETTING = "spark.marketlake.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_ROW_BYTES, _FIELD_BYTES = 16, 8


def _variable_size_sql(field: StructField) -> str:
    """Return a SQL expression for the size in bytes of a field's variable-length data, excluding its fixed slot."""
    name = "`" + field.name.replace("`", "``") + "`"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"coalesce(octet_length(to_json({name})), 0)"
    return (
        f"coalesce(octet_length({name}), 0)"
        if isinstance(field.dataType, (StringType, BinaryType))
        else "0"
    )


class LookupTable:
    """A lookup table that is materialized once, with its size measured in the same pass.

    Join fact tables to ``side``. Up to the broadcast limit this is a broadcast join, so the facts are not shuffled.
    Above it, it is a sort-merge join of two plain shuffles, the only plan shape in which adaptive execution can
    split a skewed key across tasks. ``side`` may be filtered and projected; for anything else use ``rows``.

    ``metrics`` are SQL aggregates over the rows. They need no extra job, and their results are stored in ``totals``.
    """

    def __init__(self, df: DataFrame, **metrics: str):
        fixed_bytes = _ROW_BYTES + _FIELD_BYTES * len(df.columns)
        row_size_sql = " + ".join(
            [f"{fixed_bytes}L", *map(_variable_size_sql, df.schema)]
        )
        metric_exprs = (
            F.expr(sql).alias(name)
            for name, sql in {"n_bytes": f"sum({row_size_sql})", **metrics}.items()
        )
        observation = Observation()
        self.rows = materialize(df.observe(observation, *metric_exprs))
        self.totals = observation.get
        self.n_bytes = self.totals["n_bytes"] or 0

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def side(self) -> DataFrame:
        limit = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        return (
            F.broadcast(self.rows) if self.n_bytes <= limit else self.rows.hint("merge")
        )
