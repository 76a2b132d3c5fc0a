"""The command-line runner."""

from __future__ import annotations

from helpers import bag
from pulseboard.__main__ import main, registry
from pulseboard.plans import batch_jobs
from pulseboard.session import run_folder


def test_registry_lists_batch_and_stream_jobs():
    jobs = registry()
    assert "commits_per_team" in jobs and "live_team_metrics" in jobs
    assert all(callable(f) for f in jobs.values())


def test_job_writes_its_result(spark, sf0001):
    out = run_folder(spark, "cli")
    assert main(["commits_per_team", sf0001, "--output", out]) == 0
    assert bag(spark.read.parquet(out).collect()) == bag(batch_jobs.commits_per_team_job(spark, sf0001).collect())


def test_ingest_stream_command_fills_a_store(spark, sf0001):
    run = run_folder(spark, "cli-ingest")
    args = ["ingest-stream", "--source", f"{sf0001}/activity_feed.parque[t]",
            "--store", f"{run}/store", "--checkpoint", f"{run}/ckpt", "--once"]
    assert main(args) == 0
    assert batch_jobs.commits_per_team_job(spark, f"{run}/store").count() > 0


def test_store_commands(spark, sf0001):
    run = run_folder(spark, "cli-store")
    assert main(["create-store", "--store", f"{run}/store"]) == 0
    assert batch_jobs.commits_per_team_job(spark, f"{run}/store").count() == 0
    assert main(["publish", "--store", sf0001, "--target", f"{run}/topics"]) == 0
    published = spark.read.parquet(f"{run}/topics").where("topic = 'commits'").count()
    assert published == spark.read.parquet(f"{sf0001}/commits.parquet").count()
