"""A saved index must match brute-force search and is valid only once fully written."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from newsflow.arrays import to_list_vectors
from newsflow.sources.stages import StageStore


def points(spark, vectors, first_id=0):
    ids = first_id + np.arange(len(vectors))
    return spark.createDataFrame(
        pa.table(
            {
                "field": ["body"] * len(ids),
                "id": ids,
                "embedding": to_list_vectors(vectors),
            }
        )
    )


def test_cached_value_is_recomputed_only_when_inputs_change(spark, out_dir):
    store = StageStore(spark, out_dir)
    assert (
        store.value("total", "first", lambda: [1, "a"])
        == store.value("total", "first", pytest.fail)
        == [1, "a"]
    )
    assert store.value("total", "second", lambda: 2) == 2
