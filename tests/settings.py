"""Spark config overrides that exercise large-data code paths on small test datasets."""

import contextlib

from streamtally.operators.slicing import MAX_UNCUT_ROWS
from streamtally.sources.segments import MAX_BATCH_BYTES_CONF

# Split every series longer than a few dozen rows into slices.
SMALL_SLICE_CONF = {
    MAX_UNCUT_ROWS: 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}
# Write small files and stream one file per micro-batch.
SMALL_BATCH_CONF = {MAX_BATCH_BYTES_CONF: 1, "spark.sql.files.maxRecordsPerFile": 200}


@contextlib.contextmanager
def changed(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
