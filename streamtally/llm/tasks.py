"""Run NumPy kernels on text columns inside Spark tasks, in slices of bounded byte size."""

from __future__ import annotations

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtally.functions.columns import named
from streamtally.llm.frames import exclude_names
from streamtally.session import scratch_path
from streamtally.sources.locations import Location

# Intermediate arrays use tens of bytes per byte of text, so Arrow batches are sliced to this size.
SLICE_BYTES = 1024 * 1024
# The JVM and Python both hold each batch off-heap at the same time. Spark's default is far larger.
BATCH_BYTES = 4 * SLICE_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_ARCHIVE = "streamtally-library.zip"

# Takes a batch's text column and any additional columns, and returns one array per output column.
Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            zip_info = zipfile.ZipInfo(
                source.relative_to(package_dir.parent).as_posix()
            )
            archive.writestr(zip_info, source.read_bytes())
    folder = Location(spark, scratch_path(spark, "library"))
    folder.add_bytes(_LIBRARY_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / _LIBRARY_ARCHIVE).uri())


def slice_by_bytes(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row slices with about ``max_bytes`` in the first column. Texts are never split."""
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    for start, end in itertools.pairwise([*starts, len(sizes)]):
        yield [values[start:end] for values in columns]
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, one value per row. Only ``inputs`` are sent to Python."""
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    run_kernel = functools.partial(_run, kernel, to_arrow_schema(output_schema))

    def compute(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch.to_struct_array() for batch in run_kernel(columns)]
        )

    computed = arrow_udf(compute, output_schema)(*inputs)
    # Wrapping the UDF in a generator stops a downstream filter from running the kernel twice.
    passthrough_cols = map(named, exclude_names(df.columns, output_schema.names))
    return df.select(*passthrough_cols, inline(array(computed)))


def flat_map(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Map rows to any number of rows of ``schema``. The first input column must be the text."""
    prepare_workers(df.sparkSession)
    run_kernel = functools.partial(
        _run, kernel, to_arrow_schema(StructType.fromDDL(schema))
    )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from run_kernel(batch.columns)

    return df.mapInArrow(compute, schema)


def _run(
    kernel: Kernel, schema: pa.Schema, columns: Sequence[pa.Array]
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_by_bytes(columns):
        yield pa.record_batch(list(kernel(*chunk)), names=schema.names).cast(schema)
