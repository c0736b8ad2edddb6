"""The whole refresh runs its stages in order and scores every curated row."""

from __future__ import annotations

import json

from marketlake.plans.common import curated_rows
from marketlake.plans.refresh import end_to_end_refresh


def test_end_to_end_refresh(spark, small_dir):
    steps = end_to_end_refresh(spark, small_dir).orderBy("step").collect()
    assert [s["stage"] for s in steps] == [
        "ingest", "curated_build", "warehouse_load", "quality_suite", "train_model", "predict"
    ]
    by_stage = {s["stage"]: s for s in steps}
    n = curated_rows(spark, small_dir).count()
    assert by_stage["curated_build"]["rows"] == n
    assert by_stage["warehouse_load"]["rows"] == n
    assert by_stage["predict"]["rows"] == n
    metrics = json.loads(by_stage["train_model"]["detail"])
    assert metrics["test_rows"] + metrics["train_rows"] == n
