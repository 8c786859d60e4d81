"""Helpers for building small test DataFrames."""

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import collect_rows


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, enumerate(values), f"at int, value {data_type}")
    return [
        value
        for _, value in sorted(collect_rows(df.select("at", column_fn(col("value")))))
    ]
