"""The streaming intake equals the batch latest-row rule, in any batch order and across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from surveycal.operators.prepare import latest_respondents
from surveycal.sources.readers import scan_respondents
from surveycal.streaming.intake import RespondentIntake, start_intake


def _expected(spark, path):
    raw = scan_respondents(spark, path)
    latest = latest_respondents(raw)
    versions = raw.groupBy("id").agg(F.count_distinct("submitted_at").cast("int").alias("versions"))
    return {r["id"]: (r["submitted_at"], r["hh_id"], r["gen"], r["versions"]) for r in latest.join(versions, "id").collect()}


def test_intake_matches_latest_rows_across_restart(spark, odd_dir):
    src = os.path.join(odd_dir, "respondents.parquet")
    raw = spark.read.parquet(src)
    work = tempfile.mkdtemp(prefix="intake-")
    uploads = os.path.join(work, "uploads")
    # Split the uploads into files whose order is not submission order.
    parts = raw.withColumn("_b", F.abs(F.hash("id", "submitted_at")) % 4)
    for b in [2, 0]:
        parts.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(uploads, f"respondents_part{b}"))
    table = os.path.join(work, "table")
    ckpt = os.path.join(work, "ckpt")
    # The stream reads files directly under the folder.
    flat = os.path.join(work, "flat")
    os.makedirs(flat)

    def publish(b):
        folder = os.path.join(uploads, f"respondents_part{b}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(flat, f"respondents_{b}_{name}"))

    for b in [2, 0]:
        publish(b)
    start_intake(spark, flat, table, ckpt).awaitTermination()
    for b in [3, 1]:
        parts.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(uploads, f"respondents_part{b}"))
        publish(b)
    # Restart from the same checkpoint: only the new files are read.
    start_intake(spark, flat, table, ckpt).awaitTermination()
    got = {
        r["id"]: (r["submitted_at"], r["hh_id"], r["gen"], r["versions"])
        for r in RespondentIntake(spark, table).current().collect()
    }
    assert got == _expected(spark, src)


def test_replayed_batch_changes_nothing(spark, odd_dir):
    src = os.path.join(odd_dir, "respondents.parquet")
    raw = spark.read.parquet(src)
    table = os.path.join(tempfile.mkdtemp(prefix="intake-replay-"), "table")
    intake = RespondentIntake(spark, table)
    first = raw.where(F.abs(F.hash("id", "submitted_at")) % 2 == 0)
    second = raw.where(F.abs(F.hash("id", "submitted_at")) % 2 == 1)
    intake.process_batch(first, 0)
    intake.process_batch(second, 1)
    # A failure after batch 1 was written makes the stream deliver it again.
    intake.process_batch(second, 1)
    rows = intake.current().collect()
    assert len(rows) == len({r["id"] for r in rows})
    got = {r["id"]: (r["submitted_at"], r["hh_id"], r["gen"], r["versions"]) for r in rows}
    assert got == _expected(spark, src)


def test_a_table_of_many_files_is_read_whole(spark, odd_dir, tmp_path):
    from surveycal.plans.queries import stream_respondent_intake

    spark.read.parquet(os.path.join(odd_dir, "respondents.parquet")).repartition(3).write.parquet(str(tmp_path / "respondents.parquet"))
    of_files = stream_respondent_intake(spark, str(tmp_path))
    of_one = stream_respondent_intake(spark, odd_dir)
    assert of_files.count() == of_one.count() > 0
    assert not of_files.exceptAll(of_one).head(1)


def test_many_files_are_merged_in_one_batch(spark, tmp_path):
    # A batch reads the earlier rows of its people, so a batch per file would read the table once per file.
    uploads = spark.range(40).selectExpr("id % 10 as id", "timestamp_seconds(1700000000 + id) as submitted_at", "cast(id as string) as hh_id")
    uploads.repartition(8).write.parquet(str(tmp_path / "uploads"))
    start_intake(spark, str(tmp_path / "uploads"), str(tmp_path / "table"), str(tmp_path / "ckpt")).awaitTermination()
    assert os.listdir(tmp_path / "table" / "current") == ["epoch=0"]
    got = {r["id"]: (r["hh_id"], r["versions"]) for r in RespondentIntake(spark, str(tmp_path / "table")).current().collect()}
    assert got == {i: (str(30 + i), 4) for i in range(10)}
