"""Helpers for comparing a DataFrame with the result of a DuckDB reference query over the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from speedmend.keys import SEGMENT
from speedmend.queries.shared_sql import with_stages
from speedmend.sources.schemas import TABLES


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run `sql` in DuckDB with the Parquet tables in `folder` registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return conn.sql(sql).to_arrow_table()


def query_to_pandas(query: str, folder: str) -> pd.DataFrame:
    """Query the correction pipeline's stages and return a pandas DataFrame for brute-force checks."""
    return run_sql(with_stages(query), folder).to_pandas()


def compute_hourly_means(
    folder: str, position_expr: str, num_positions: int
) -> pd.DataFrame:
    """Average positive speeds by segment and position, dropping segments with any missing position."""
    query = f"SELECT *, {position_expr} AS position FROM profiles WHERE binid BETWEEN 0 AND 671 AND mph > 0"
    means = query_to_pandas(query, folder).pivot_table("mph", SEGMENT, "position")
    return means.reindex(columns=range(num_positions)).dropna().sort_index()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, floating-point ones last so rounding error does not affect the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance of 1e-9 for floats."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that `df` matches the result of `sql` over the tables in `folder`, and return the row count."""
    actual = df.toArrow()
    assert_same_rows(actual, run_sql(sql, folder))
    return actual.num_rows
