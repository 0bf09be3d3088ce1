"""Test repartitioning of tables that have too few files to use all cores."""

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import spark_partition_id

from wakeline.llm.rows import ensure_parallelism
from wakeline.runtime.scratch import materialize


@pytest.mark.parametrize(
    ("n_rows", "n_files", "is_dealt"),
    [(90_000, 1, True), (90_000, 4, False), (0, 1, False)],
)
def test_repartitions_only_tables_with_too_few_files(
    spark, monkeypatch, n_rows, n_files, is_dealt
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    input_df = materialize(
        spark.range(0, n_rows, 1, n_files).selectExpr(
            "id", "sha2(string(id), 256) AS text"
        )
    )
    result_df = ensure_parallelism(input_df)
    partition_assignments = result_df.select(
        "id", spark_partition_id().alias("task")
    ).toArrow()
    assert (result_df is not input_df) == is_dealt
    assert sorted(partition_assignments["id"].to_pylist()) == list(range(n_rows))
    assert len(partition_assignments["task"].unique()) == min(n_rows, 4)
