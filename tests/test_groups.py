"""Tests for applying a kernel to each group's rows and model."""

from __future__ import annotations

from newsflow.operators.groups import Groups, output_schema
from tests.support import collect_sorted_rows


def test_kernel_receives_all_rows_in_bounded_batches(spark):
    df = spark.range(0, 9000, 1, 1).selectExpr("id", "int(id < 10) AS family")
    groups = Groups.of(df, ["family"], "id")
    schema = output_schema(df, [], "rows bigint, has_model boolean")

    def kernel(batch, model):
        return {"rows": [len(batch)], "has_model": [model is not None]}

    calls = collect_sorted_rows(
        groups.map(df, groups.sizes.filter("family = 0"), kernel, schema)
    )
    assert calls == [(10, False), (798, True), *[(2048, True)] * 4]
