"""Streaming jobs end equal to their batch forms, also across a restart.

Each table is split into three files.  The stream first sees two of them
and stops; the third file then lands, and the job is run again on the same
work folder.  The final result must equal the batch job over all rows, with
nothing lost and nothing applied twice.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import spark_rows
from threadcluster import schemas, streaming
from threadcluster.plans import changes, lines, points


def _split(src_dir: str, name: str, out: Path, parts: int = 3) -> list[Path]:
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = out / f"{name}-{i:04d}.parquet"
        files.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return files


def _stage(small_dir: str, tmp_path: Path, tables: list[str]) -> tuple[Path, Path, dict]:
    """Split tables into a holding folder; return (live folder, holding, files)."""
    live, hold = tmp_path / "live", tmp_path / "hold"
    live.mkdir()
    hold.mkdir()
    files = {t: _split(small_dir, t, hold) for t in tables}
    for other in Path(small_dir).glob("*.parquet"):
        if other.stem not in tables:
            (live / other.name).symlink_to(other)
    return live, hold, files


def _land(live: Path, files: list[Path]) -> None:
    for f in files:
        f.rename(live / f.name)


@pytest.mark.parametrize("stream_job, batch_job, table", [
    (streaming.stream_ingest_lines, lines.load_postings_from_lines, "posting_lines"),
    (streaming.stream_upsert_post_versions, changes.upsert_post_versions, "post_versions"),
    (streaming.stream_assign_points, lambda s, d: points.assign_clusters(s, d, set_id=1), "question_points"),
    (streaming.stream_cluster_sizes, lambda s, d: points.cluster_sizes(s, d, set_id=1), "question_points"),
])
def test_stream_restart_ends_at_batch_result(spark, small_dir, tmp_path, stream_job, batch_job, table):
    live, _, files = _stage(small_dir, tmp_path, [table])
    work = str(tmp_path / "work")
    _land(live, files[table][:2])
    stream_job(spark, str(live), work_dir=work)
    _land(live, files[table][2:])
    got = stream_job(spark, str(live), work_dir=work)
    assert spark_rows(got) == spark_rows(batch_job(spark, small_dir))


def test_scored_stream_restart_ends_at_scores_of_the_feed(spark, small_dir, tmp_path):
    from threadcluster.operators import changes as change_ops, threads
    from threadcluster.sources.tables import read_post_versions

    live, _, files = _stage(small_dir, tmp_path, ["post_versions"])
    work = str(tmp_path / "work")
    _land(live, files["post_versions"][:1])
    streaming.stream_scored_postings(spark, str(live), work_dir=work)
    _land(live, files["post_versions"][1:])
    got = streaming.stream_scored_postings(spark, str(live), work_dir=work)

    versions = read_post_versions(spark, small_dir)
    empty = spark.createDataFrame([], versions.select(*change_ops.POSTING_COLUMNS).schema)
    state = change_ops.upsert_post_versions(empty, versions)
    assert spark_rows(got) == spark_rows(threads.scored_postings(state))


def test_ingest_quarantine_ends_at_batch_rejects(spark, small_dir, tmp_path):
    live, _, files = _stage(small_dir, tmp_path, ["posting_lines"])
    work = tmp_path / "work"
    _land(live, files["posting_lines"])
    streaming.stream_ingest_lines(spark, str(live), work_dir=str(work))
    rejects = spark.read.parquet(str(work / "rejects")).select("line", "reason")
    assert spark_rows(rejects) == spark_rows(lines.parse_rejects(spark, small_dir))


def test_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    from threadcluster.streaming.sources import table_stream

    lines = spark.read.parquet(f"{small_dir}/posting_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "posting_lines.parquet"))
    query = (table_stream(spark, str(tmp_path), "posting_lines", lines.schema).writeStream.format("memory")
             .queryName("part_file_lines").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("part_file_lines").count() == lines.count()


def test_scores_are_empty_after_every_answer_is_deleted(spark, tmp_path):
    """A made-up feed: one answered question whose only answer is deleted in a later batch."""
    made, gone = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    question = (1, 1, 1, None, None, 5, "Java", False, made, made)
    answer = (2, 10, 2, None, 1, 3, None, False, made, made)
    for number, rows in enumerate([[question, answer], [(3, 10, 2, None, 1, 3, None, True, gone, gone)]]):
        spark.createDataFrame(rows, schemas.POST_VERSIONS).write.parquet(f"{tmp_path}/post_versions-{number}.parquet")
        scores = streaming.stream_scored_postings(spark, str(tmp_path))  # continues in the job's own folder
        assert scores.count() == 1 - number
