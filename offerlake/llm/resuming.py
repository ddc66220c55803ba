"""Checkpoint each stage's output, so that an interrupted run loses only the current stage."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.folder import Folder
from offerlake.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order on the `documents` in `data_dir` and return their outputs by name.

    Each stage writes to a new directory in `work_dir` and is complete once the NAME.json marker
    points to it. Completed stages are skipped, partial output is never read, and nothing is deleted.

    Raises ValueError if a checkpoint was built from a different input directory or upstream stage.
    Changes to the tables in `data_dir` or to a stage's code are not detected: use a new `work_dir`.
    """
    work_folder = Folder(spark, work_dir)
    source = Folder(spark, data_dir).uri
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in stages:
        marker = f"{name}.json"
        if marker not in work_folder.names():
            attempt_dir = f"{name}-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(f"{work_dir}/{attempt_dir}")
            work_folder.publish_text(
                marker, json.dumps({"source": source, "table": attempt_dir})
            )
        checkpoint = json.loads(work_folder.read_text(marker))
        if checkpoint["source"] != source:
            raise ValueError(
                f"{name} in {work_dir} was made from {checkpoint['source']}"
            )
        source = checkpoint["table"]
        docs = outputs[name] = spark.read.parquet(f"{work_dir}/{source}")
    return outputs
