"""Test queries against their reference SQL definitions, and test the CLI."""

import duckdb
import pytest

from candlewick.llm import definitions, queries
from candlewick.llm.__main__ import main
from tests.compare import assert_same_table
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_passages, definitions.DEDUPLICATED_PASSAGES_SQL),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["passages", "benchmark"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_table(
            query(spark, sample_dir), conn.sql(statement).to_arrow_table()
        )


def test_cli_runs_operator(spark, tmp_path):
    # This is a dummy password.
    make_documents_df(spark, [(1, "password=not-a-real-one")]).write.parquet(
        f"{tmp_path}/documents"
    )
    main(["secrets", f"{tmp_path}/documents", f"{tmp_path}/findings"])
    assert spark.read.parquet(f"{tmp_path}/findings").collect() == [
        (1, [("assign", 0, 23)])
    ]
