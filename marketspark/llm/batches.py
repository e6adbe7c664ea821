"""Run Arrow batch functions over tables of documents."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A batch is worked on in slices of about this many bytes, so that a run of very long texts
#: does not multiply a worker's memory: words and shingles take many times the room of their text. A single longer row makes a slice of its own.
SLICE_BYTES = 4 << 20


def release_memory() -> None:
    """Give freed memory back to the system: a worker outlives its task, and so would what it holds."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch until each part is small or a single row; empty batches give nothing."""
    cuts = [(0, batch.num_rows)]
    while cuts:
        start, end = cuts.pop()
        part = batch.slice(start, end - start)
        if end - start > 1 and part.nbytes > most:
            half = (start + end) // 2
            cuts += [(half, end), (start, half)]
        elif end > start:
            # Some Arrow text functions misread arrays that begin within a buffer, so parts are copies.
            yield part if end - start == batch.num_rows else batch.take(pa.array(range(start, end)))
            release_memory()


def with_columns(
    df: DataFrame,
    source: str,
    made: str,
    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    most: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns, declared by `made` as DDL, that a function makes of column `source`.

    `prepare` is called once in each task and returns the function, which gets slices of about `most`
    bytes. All other columns pass unchanged. A column of the input that has the name of a new one is
    replaced.
    """
    fields = T._parse_datatype_string(made).fields
    taken = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    names = [f.name for f in kept]
    needed = df.select(*[df[f"`{n}`"] for n in names], df[source].alias("__source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, most):
                columns = part.columns
                yield pa.RecordBatch.from_arrays(
                    columns[:-1] + compute(columns[-1]), names + [f.name for f in fields]
                )

    return needed.mapInArrow(run, T.StructType(kept + fields))
