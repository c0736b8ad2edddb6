"""The whole refresh in order: ingest, curated build, warehouse, quality, model, scoring."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import model as m
from marketlake.plans import curated, ingest, model, quality, warehouse
from marketlake.plans.common import default_lake_dir, default_warehouse
from marketlake.sources import lake


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every stage in order and return one summary row per stage.

    Each stage reads what the previous one wrote: the warehouse, quality suite, model and
    predictions all read the curated copy in the lake rather than recomputing the joins.
    Predictions for every curated row are written next to the curated table.
    """
    steps: list[tuple[int, str, int, str, float]] = []

    def record(name: str, rows: int, detail: dict, started: float) -> None:
        steps.append((len(steps) + 1, name, int(rows), json.dumps(detail, default=str), time.time() - started))

    t = time.time()
    report = ingest.ingest_raw_tables(spark, source_dir).collect()
    record("ingest", sum(r["rows"] for r in report), {"tables": len(report)}, t)

    t = time.time()
    lake_dir = default_lake_dir(spark, source_dir)
    built = curated.build_curated_lake(spark, source_dir, lake_dir)
    record("curated_build", built.count(), {"lake": lake_dir}, t)

    t = time.time()
    cur = lake.load_curated_or_empty(spark, lake_dir)
    database, location = default_warehouse(spark, source_dir)
    loaded = {r["table_name"]: r["rows"] for r in warehouse.load_warehouse(spark, cur, database, location).collect()}
    record("warehouse_load", loaded.get("fact_orders", 0), loaded, t)

    t = time.time()
    checks = quality.quality_results(cur).collect()
    record(
        "quality_suite",
        len(checks),
        {"suite_success": all(r["success"] for r in checks)},
        t,
    )

    t = time.time()
    metrics = model.train_delivery_model(spark, source_dir).collect()[0].asDict()
    record("train_model", metrics["train_rows"], metrics, t)

    t = time.time()
    scored = m.score(model.load_model(spark, source_dir), cur, list(cur.columns[:9]))
    predictions = f"{lake_dir.rstrip('/')}/predictions"
    scored.write.mode("overwrite").parquet(predictions)
    written = spark.read.parquet(predictions).agg(F.count(F.lit(1))).first()[0]
    record("predict", written, {"predictions": predictions}, t)

    return spark.createDataFrame(steps, "step int, stage string, rows bigint, detail string, seconds double")
