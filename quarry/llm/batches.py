"""Per-text Python functions over Arrow batches, for operators that need a library or a loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows worked on at a time: few enough that long texts and their results fit in memory.
SLICE = 1000


def map_values(df: DataFrame, value: str, schema: str, make: Callable[[], Callable], keep: str = "doc_id") -> DataFrame:
    """Column ``keep`` and the columns of ``schema``, computed from column ``value`` row by row.

    ``make`` runs once in every task and returns the function: value (or None) -> tuple.
    """
    source = df.select(F.col(keep), F.col(value).alias("value"))
    out = StructType([source.schema[0], *StructType.fromDDL(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = make(), to_arrow_schema(out)
        for batch in (whole.slice(i, SLICE) for whole in batches for i in range(0, whole.num_rows, SLICE)):
            rows = [compute(v) for v in batch.column(1).to_pylist()]
            columns = list(zip(*rows)) if rows else [[] for _ in range(len(out) - 1)]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *arrays], schema=arrow)

    return source.mapInArrow(run, out)


class Memo(dict):
    """Remembers ``compute(key)``; start afresh with :meth:`trim` once it holds ``limit`` keys."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
