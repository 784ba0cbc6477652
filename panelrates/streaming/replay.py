"""Backfill a streaming job from an archived feed.

The archive is staged as batches of files, which are moved to the job's inbox one at a time. The job stops
after each batch and resumes from its checkpoint, so it can continue with the live feed after the backfill.
"""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.plans.ingest import DELIVERY_HEADER
from panelrates.sources.csv_files import LINES_PER_FILE, write_csv_files
from panelrates.sources.files import list_names, make_folder, move
from panelrates.streaming.base import StreamingJob

BATCHES = 3


def replay_rows(job: StreamingJob, df: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Replay ``df`` as Parquet files, randomly split into batches, and return the job's result."""
    staging_dir = _staging_folder(job)
    df.withColumn("batch", F.floor(F.rand(seed=1) * batches)).write.partitionBy(
        "batch"
    ).parquet(staging_dir)
    return _replay_staged_batches(
        job if job.expected_rows else replace(job, expected_rows=df.count()),
        staging_dir,
    )


def replay_csv_lines(
    job: StreamingJob, lines: DataFrame, batches: int = BATCHES
) -> DataFrame:
    """Replay ``lines`` as CSV files and return the job's result."""
    staging_dir = _staging_folder(job)
    # Cap each file at the per-batch line count, so that even a single delivery spans all batches.
    write_csv_files(
        lines,
        staging_dir,
        DELIVERY_HEADER,
        batches,
        min(lines.count() // batches + 1, LINES_PER_FILE),
    )
    return _replay_staged_batches(job, staging_dir)


def _staging_folder(job: StreamingJob) -> str:
    """Return a unique staging path next to the inbox, so that both are on the same file system."""
    return f"{job.inbox.rstrip('/')}-staging-{uuid.uuid4().hex}"


def _replay_staged_batches(job: StreamingJob, staging_dir: str) -> DataFrame:
    make_folder(job.spark, job.inbox)
    for name in list_names(job.spark, staging_dir):
        if name.startswith("batch="):
            move(
                job.spark,
                f"{staging_dir}/{name}",
                f"{job.inbox}/replay-{uuid.uuid4().hex}",
            )
            job.catch_up()
    return job.result()
