"""The upload stream over a table kept as a folder, stopped and run again."""

from gridload.plans import jobs
from gridload.schemas import TABLES


def test_stream_reads_folders_and_resumes(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    for name in TABLES:
        if name not in ("report_uploads", "report_cells"):
            (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    uploads = spark.read.parquet(f"{source}/report_uploads.parquet").limit(9)
    folder, root = str(tmp_path / "report_uploads.parquet"), str(tmp_path / "store")
    uploads.repartition(2).write.parquet(folder)
    first = jobs.ingest_stream(spark, str(tmp_path), root).collect()
    assert first
    assert sorted(jobs.ingest_stream(spark, str(tmp_path), root).collect()) == sorted(first)


def test_stream_reads_a_table_of_one_file(spark, data_dir):
    assert jobs.ingest_stream(spark, f"{data_dir}/sf0.001").count() > 0
