"""Incremental intake of respondent uploads with Structured Streaming.

Uploads arrive as Parquet files in a folder.  A streaming query reads them in
arrival order and upserts a *current respondents* table keyed by ``id``: for
each person the upload with the latest ``submitted_at`` and the number of
distinct upload times seen (``versions``).  No upload is dropped for being late,
so there is no watermark.

Storage is two append-only, epoch-partitioned Parquet tables under the table
folder:

* ``versions/epoch=<n>/attempt=<a>`` - the distinct ``(id, submitted_at)`` pairs of batch n;
* ``current/epoch=<n>/attempt=<a>``  - the merged current row of every id batch n touched.

Batch n reads only epochs below n, and every attempt at a batch writes a new
folder; nothing is overwritten.  A batch replayed after a failure (the
streaming checkpoint re-delivers it) writes an identical second copy, which the
readers absorb: versions are counted distinct, and the current table keeps
each id's row from its highest epoch, where copies are equal.

A batch takes all files that have arrived since the last one.  Since it reads the
earlier rows of its people, a batch per file would read the tables once per file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveycal.schemas import RESPONDENT_FIELDS, conform, lower_case_columns, struct_of
from surveycal.session import checkpoint_dir, join_path, output_dir, path_exists, path_is_folder

PAYLOAD = [name for name, _ in RESPONDENT_FIELDS if name not in ("id", "submitted_at")]


def _read_epochs(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    df = spark.read.option("basePath", path).parquet(path)
    return df if below is None else df.where(F.col("epoch") < below)


def _latest_per_id(df: DataFrame, order_first: str = "submitted_at") -> DataFrame:
    row = F.max(F.struct(order_first, *[c for c in df.columns if c not in ("id", order_first)])).alias("_r")
    picked = df.groupBy("id").agg(row)
    return picked.select("id", "_r.*")


class RespondentIntake:
    """Upsert micro-batches of uploads into the current-respondents table in ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir
        self.current_dir = join_path(table_dir, "current")
        self.versions_dir = join_path(table_dir, "versions")

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        rows = conform(lower_case_columns(batch, "respondents"), "respondents", RESPONDENT_FIELDS)
        rows = rows.select("id", "submitted_at", *PAYLOAD).persist()
        try:
            pairs = rows.select("id", "submitted_at").distinct()
            attempt = f"attempt={uuid.uuid4().hex}"
            pairs.write.mode("errorifexists").parquet(join_path(self.versions_dir, f"epoch={epoch}", attempt))
            ids = rows.select("id").distinct()

            merged = _latest_per_id(rows)
            previous = _read_epochs(self.spark, self.current_dir, below=epoch)
            if previous is not None:
                prior = previous.join(ids, "id", "left_semi")
                prior = _latest_per_id(prior.select("epoch", "id", "submitted_at", *PAYLOAD), "epoch").drop("epoch")
                merged = _latest_per_id(merged.unionByName(prior.select(*merged.columns)))

            seen = _read_epochs(self.spark, self.versions_dir)
            seen = seen.where(F.col("epoch") <= epoch).join(ids, "id", "left_semi")
            versions = seen.groupBy("id").agg(F.count_distinct("submitted_at").cast("int").alias("versions"))
            out = merged.join(versions, "id")
            out.write.mode("errorifexists").parquet(join_path(self.current_dir, f"epoch={epoch}", attempt))
        finally:
            rows.unpersist()

    def current(self) -> DataFrame:
        """The current row of every id seen so far."""
        cur = _read_epochs(self.spark, self.current_dir)
        if cur is None:
            schema = struct_of(RESPONDENT_FIELDS)
            return self.spark.createDataFrame([], schema).withColumn("versions", F.lit(None).cast("int"))
        return _latest_per_id(cur.select("epoch", "id", "submitted_at", *PAYLOAD, "versions"), "epoch").drop("epoch")


def start_intake(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_location: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the intake stream over upload files in ``source_dir``.

    ``available_now`` processes every file present and stops (a scheduled
    batch-style run); otherwise the query keeps running and picks up new files.
    ``files_per_trigger`` limits the files of one batch.
    """
    reader = spark.readStream.schema(struct_of(RESPONDENT_FIELDS)).option("pathGlobFilter", file_glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    intake = RespondentIntake(spark, table_dir)
    writer = stream.writeStream.foreachBatch(intake.process_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_intake(
    spark: SparkSession,
    source_dir: str,
    table_dir: str | None = None,
    checkpoint_location: str | None = None,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """Process every upload file now and return the current table with ``studyid``."""
    run = uuid.uuid4().hex[:12]
    table_dir = table_dir or join_path(output_dir(spark), "respondent_intake", run)
    checkpoint_location = checkpoint_location or join_path(checkpoint_dir(spark), "respondent_intake", run)
    query = start_intake(spark, source_dir, table_dir, checkpoint_location, file_glob)
    query.awaitTermination()
    current = RespondentIntake(spark, table_dir).current()
    return current.select(F.col("id").cast("string").alias("studyid"), *current.columns)


def table_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder and the file pattern that make up a Parquet table, stored as one file or as a folder of files."""
    if path_is_folder(spark, path):
        return path, "*.parquet"
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or ".", name
