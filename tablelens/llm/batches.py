"""Running plain functions over one column of a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Converter = Callable[[list], Sequence[Iterable]]
#: Rows that are Python objects at the same time.
ROWS_AT_ONCE = 512


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded length."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def map_column(
    frame: DataFrame, column: str, make: Callable[[], Converter], outputs: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns with new columns computed from ``column``.

    ``make()`` runs once per partition and returns a function from a list of
    values to one iterable per column of ``outputs`` (a DDL string). Rows are
    independent, so a lost executor costs only its own partitions.
    """
    source = frame.select(*keep, column)
    kept = [frame.schema[name] for name in keep]
    schema = StructType(kept + StructType.fromDDL(outputs).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        convert = make()
        for batch in slices(batches):
            made = convert(batch.column(len(kept)).to_pylist())
            new = [pa.array(values, type=field.type) for values, field in zip(made, list(arrow)[len(kept):], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], names=arrow.names)

    return source.mapInArrow(run, schema)


def keep_rows(frame: DataFrame, column: str, make: Callable[[], Callable[[list], Iterable[bool]]]) -> DataFrame:
    """The rows of ``frame``, with all their columns, for which the made function is true of ``column``."""
    at = frame.columns.index(column)

    def run(batches):
        judge = make()
        for batch in slices(batches):
            yield batch.filter(pa.array(judge(batch.column(at).to_pylist()), type=pa.bool_()))

    return frame.mapInArrow(run, frame.schema)
