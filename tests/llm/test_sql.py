import duckdb
import pytest

from streamtally.llm import plans, plans_sql
from streamtally.sources.tables import table_path
from tests.comparing import assert_rows
from tests.datasets import get_dataset_dir


@pytest.mark.parametrize(
    "plan",
    [plans.benchmark_contamination, plans.nearest_embeddings, plans.repeated_passages],
)
def test_plan_matches_duckdb_sql_on_stored_tables(spark, plan):
    data_dir = get_dataset_dir("sf0.001")
    with duckdb.connect() as conn:
        for table in ("benchmark", "documents", "embeddings"):
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = conn.sql(getattr(plans_sql, plan.__name__.upper()))
        result_df = plan(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
