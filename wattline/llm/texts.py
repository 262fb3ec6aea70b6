"""Running a function of texts inside Spark's tasks, and remembering what it made of frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_texts(
    docs: DataFrame, text: str, carry: Sequence[str], function: Callable[[pa.Array], Sequence[pa.Array]], fields: str
) -> DataFrame:
    """Each row of ``docs`` as a struct column ``row`` of its columns ``carry``, beside what ``function`` makes of its text.

    ``function`` gets a batch of texts (null texts as empty ones) and returns the
    arrays of the columns that ``fields`` declares. The struct keeps names of
    ``docs`` apart from those of the results.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    out = StructType([rows.schema["row"], *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *function(batch.column(1))], names=out.names)

    return rows.mapInArrow(run, out)


class Memo(dict):
    """Results of ``make`` by key; emptied when it holds ``limit`` of them, so a task's memory is bounded."""

    def __init__(self, make: Callable, limit: int = 500_000, longest: int = 64):
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
