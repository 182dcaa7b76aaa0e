"""Tests that streaming jobs recover from failures after a batch is written and handle out-of-order input."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from branchbook.functions.times import HOUR_COLUMN
from branchbook.operators.ancestry import get_node_locations
from branchbook.plans.compact import compact, files_per_hour
from branchbook.queries import streams
from branchbook.queries.dataset import (
    HISTORY_RANGE,
    RUN_DATE,
    Dataset,
    filter_clean_facts,
)
from branchbook.sources.exports import read_export, write_export
from branchbook.streaming.arrivals import Replay, read_file_stream, run_available_now
from branchbook.streaming.ingest import FactJoiner, LineValidator, FactDeduplicator
from branchbook.streaming.summaries import (
    FeedGaps,
    HourlyTotals,
    LateFacts,
    LatestFacts,
)
from branchbook.streaming.waiting import PendingFacts
from tests.building import ts, clean_facts, list_data_files, create_df
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

JOBS = {
    "joiner": (
        lambda dataset: FactJoiner(dataset.spark, dataset.work, dataset.places()),
        streams.STREAM_REFRESH_HOURS_SQL,
    ),
    "repeats": (
        lambda dataset: FactDeduplicator(dataset.spark, dataset.work),
        streams.STREAM_DROP_REPEATS_SQL,
    ),
    "totals": (
        lambda dataset: HourlyTotals(dataset.spark, dataset.work, dataset.roots()),
        streams.STREAM_HOURLY_TOTALS_SQL,
    ),
    "silences": (
        lambda dataset: FeedGaps(dataset.spark, dataset.work, dataset.roots()),
        streams.STREAM_FEED_SILENCES_SQL,
    ),
    "latest": (
        lambda dataset: LatestFacts(dataset.spark, dataset.work, dataset.places()),
        streams.STREAM_LATEST_PER_KEY_SQL,
    ),
    "late": (
        lambda dataset: LateFacts(dataset.spark, dataset.work),
        streams.STREAM_LATE_FACTS_SQL,
    ),
}


def prepare_two_batch_replay(dataset, table_name, time_column="load_time"):
    return Replay.prepare(
        dataset[table_name],
        time_column,
        [ts("2024-02-05")],
        f"{dataset.work}/{table_name}",
    )


def run_with_one_failure(job, *inputs):
    """Inject a failure after a batch is written but before it is committed, then restart the job."""
    original_process = type(job).process

    def process_then_fail(self, batch_df, batch_id):
        original_process(self, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(type(job), "process", process_then_fail)
        run_available_now(job.spark, job.writer(*inputs))
    run_available_now(job.spark, job.writer(*inputs))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_and_replayed_batches(spark, awkward, name):
    dataset, (make_job, expected_sql) = Dataset(spark, awkward), JOBS[name]
    job = make_job(dataset)
    replay = prepare_two_batch_replay(dataset, "facts")
    run_available_now(spark, job.writer(filter_clean_facts(replay.deliver(1))))
    run_with_one_failure(job, filter_clean_facts(replay.deliver(0)))
    assert_matches_sql(job.read(), awkward, expected_sql)


@pytest.mark.parametrize(
    "waves", [[(0, None), (1, 0), (None, 1)], [(None, 0), (1, 1), (0, None)]]
)
def test_pending_facts_handles_either_stream_arriving_first(spark, awkward, waves):
    dataset = Dataset(spark, awkward)
    job = PendingFacts(spark, dataset.work, dataset.roots().select("pk"))
    fact_replay = prepare_two_batch_replay(dataset, "facts")
    dump_replay = prepare_two_batch_replay(dataset, "node_dumps", "dump_time")
    for fact_batch_index, dump_batch_index in waves:
        run_with_one_failure(
            job,
            filter_clean_facts(fact_replay.deliver(fact_batch_index)),
            dump_replay.deliver(dump_batch_index),
        )
    assert_matches_sql(job.read(), awkward, streams.STREAM_WAITING_FACTS_SQL)


def test_validator_recovers_from_lost_commit_with_one_file_per_batch(
    spark, awkward, tmp_path
):
    lines_df = Dataset(spark, awkward)["fact_lines"]
    lines_df.repartition(3).write.parquet(str(tmp_path / "inbox"))
    job = LineValidator(spark, str(tmp_path), RUN_DATE, HISTORY_RANGE)
    stream_df = read_file_stream(
        spark, str(tmp_path / "inbox"), lines_df.schema, max_bytes=1
    )
    run_available_now(spark, job.writer(stream_df))
    for commit_file in (tmp_path / "validated_progress/commits").glob("*2*"):
        commit_file.unlink()
    run_available_now(spark, job.writer(stream_df))
    assert (tmp_path / "validated_progress/commits/2").exists()
    assert_matches_sql(job.read(), awkward, streams.STREAM_VALIDATE_FACTS_SQL)


def test_side_table_contains_exactly_the_late_facts(spark, awkward):
    dataset = Dataset(spark, awkward)
    job = LateFacts(spark, dataset.work)
    replay = prepare_two_batch_replay(dataset, "facts")
    for batch_index in (0, 1, 1):
        run_available_now(
            spark, job.side_writer(filter_clean_facts(replay.deliver(batch_index)))
        )
    columns = ["pk", "notional", "event_time", "load_time"]
    facts = collect_rows(dataset.clean_facts().select(columns))
    late_facts = [
        fact
        for fact in facts
        if (fact[3] - ts(str(fact[2].date()))).total_seconds() > 24 * 3600
    ]
    assert_rows_equal(job.side_table.read().select(columns), late_facts)


def test_batch_appends_without_rewriting_existing_files(spark, tmp_path):
    job = FactJoiner(
        spark,
        str(tmp_path),
        get_node_locations(create_df(spark, [(1, None, "a")], "nodes")),
    )
    job.process(
        clean_facts(spark, (1, 1.0, "2024-02-01 01:00"), (1, 2.0, "2024-02-01 02:00")),
        0,
    )
    files_before = list_data_files(job.table.path)
    job.process(clean_facts(spark, (1, 3.0, "2024-02-01 02:30")), 1)
    files_after = list_data_files(job.table.path)
    assert files_before["2024-02-01 01:00:00"] == files_after["2024-02-01 01:00:00"]
    assert files_before["2024-02-01 02:00:00"] < files_after["2024-02-01 02:00:00"]
    assert job.table.read_range(HISTORY_RANGE).count() == 3


@pytest.mark.parametrize("source", ["facts", "fact_lines"])
def test_sink_table_supports_compaction_replay_and_export(
    spark, awkward, tmp_path, source
):
    dataset = Dataset(spark, awkward)
    if source == "facts":
        job = FactJoiner(spark, f"{tmp_path}/job", dataset.places())
        preprocess = filter_clean_facts
        expected_sql = streams.STREAM_REFRESH_HOURS_SQL
    else:
        job = LineValidator(spark, f"{tmp_path}/job", RUN_DATE, HISTORY_RANGE)
        preprocess = lambda df: df
        expected_sql = streams.STREAM_VALIDATE_FACTS_SQL
    replay = Replay.prepare(
        dataset[source], "load_time", streams.WAVE_CUTOFFS, f"{tmp_path}/waves"
    )
    for batch_index in (0, 1):
        run_available_now(spark, job.writer(preprocess(replay.deliver(batch_index))))
    assert compact(job.table)
    assert {
        n_files
        for (n_files,) in collect_rows(files_per_hour(job.table).select("n_files"))
    } == {1}

    deleted_commits = [
        commit_file.unlink()
        for commit_file in tmp_path.glob("job/*progress/commits/*1*")
    ]
    run_available_now(spark, job.writer(preprocess(replay.deliver(2))))
    assert deleted_commits
    assert_matches_sql(job.read(), awkward, expected_sql)
    write_export(job.table.read_range(HISTORY_RANGE), f"{tmp_path}/export", HOUR_COLUMN)
    assert (
        read_export(spark, f"{tmp_path}/export", job.table.columns).count()
        == job.read().count()
    )


def count_rows_written(folder, write_fn):
    """Call `write_fn` and return the row count of the new files, asserting that no existing file was removed."""
    files_before = set(folder.rglob("part-*"))
    write_fn()
    files_after = set(folder.rglob("part-*"))
    assert files_before <= files_after
    return sum(pq.read_metadata(file).num_rows for file in files_after - files_before)


def test_small_batch_on_large_table_writes_only_changed_rows(spark, tmp_path):
    locations_df = get_node_locations(
        create_df(spark, [(pk, None, "a") for pk in range(200)], "nodes")
    )
    facts_df = clean_facts(
        spark, *[(pk, 1.0, f"2024-02-0{day}") for pk in range(200) for day in (1, 5)]
    )
    single_fact_df = clean_facts(spark, (7, 1.0, "2024-02-03"))
    gaps_job = FeedGaps(
        spark, str(tmp_path), locations_df.select("pk", "pk AS root_pk")
    )
    gaps_job.process(facts_df, 0)
    assert (
        count_rows_written(tmp_path, lambda: gaps_job.process(single_fact_df, 1)) == 2
    )
    latest_job = LatestFacts(spark, str(tmp_path), locations_df)
    latest_job.process(
        facts_df.dropDuplicates(["pk"]).selectExpr("*", "2L AS n_rows"), 0
    )
    assert (
        count_rows_written(
            tmp_path,
            lambda: latest_job.process(
                single_fact_df.selectExpr("*", "3L AS n_rows"), 1
            ),
        )
        == 1
    )


def test_releasing_pending_facts_from_multiple_batches_rewrites_only_affected_bucket(
    spark, tmp_path
):
    job = PendingFacts(
        spark,
        str(tmp_path),
        get_node_locations(create_df(spark, [], "nodes")).select("pk"),
    )

    def process_batch(keys, dump_rows, batch_id):
        facts_df = clean_facts(spark, *[(pk, 1.0, "2024-02-01") for pk in keys]).select(
            "pk", "notional", "event_time"
        )
        job.process(
            facts_df.unionByName(
                create_df(spark, dump_rows, "node_dumps"), allowMissingColumns=True
            ),
            batch_id,
        )

    for batch_id in range(3):
        process_batch(range(100), [], batch_id)
    files_before = set(job.waiting.read().inputFiles())
    process_batch([], [(7, None, "found", ts("2024-02-02"))], 3)
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in files_before - set(job.waiting.read().inputFiles())
            }
        )
        == 1
    )
    assert (job.waiting.read().count(), job.released.read().count()) == (297, 3)


@pytest.mark.parametrize("kind", [LatestFacts, FeedGaps, PendingFacts])
def test_spark_job_count_per_batch_does_not_grow(spark, tmp_path, kind):
    locations_df = get_node_locations(create_df(spark, [(1, None, "a")], "nodes"))
    lookups = {
        FeedGaps: locations_df.select("pk", "pk AS root_pk"),
        PendingFacts: locations_df.select("pk"),
    }
    job = kind(spark, str(tmp_path), lookups.get(kind, locations_df))
    sc = spark.sparkContext
    job_counts = []
    for batch_id in range(7):
        batch_df = clean_facts(
            spark, *[(pk, 1.0, f"2024-02-0{batch_id + 1}") for pk in (1, 2)]
        )
        if kind is LatestFacts:
            batch_df = batch_df.selectExpr("*", "1L AS n_rows")
        elif kind is PendingFacts:
            batch_df = batch_df.unionByName(
                create_df(spark, [], "node_dumps"), allowMissingColumns=True
            )
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"{tmp_path}/{batch_id}")
        job.process(batch_df, batch_id)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert 0 < min(job_counts[5:]) <= max(job_counts[:3]), job_counts


def test_late_facts_split_then_close_feed_gap(spark, tmp_path):
    roots_df = get_node_locations(create_df(spark, [(1, None, "a")], "nodes")).select(
        "pk", "pk AS root_pk"
    )
    job = FeedGaps(spark, str(tmp_path), roots_df)
    batches = [
        (["01:00", "04:00"], [("01:00", "04:00")]),
        (["02:30"], [("01:00", "02:30"), ("02:30", "04:00")]),
        (["02:00", "03:00"], []),
    ]
    for batch_id, (event_times, expected_gaps) in enumerate(batches):
        job.process(
            clean_facts(
                spark, *[(1, 1.0, f"2024-02-01 {time}") for time in event_times]
            ),
            batch_id,
        )
        assert_rows_equal(
            job.read(),
            [
                (1, ts(f"2024-02-01 {start}"), ts(f"2024-02-01 {end}"))
                for start, end in expected_gaps
            ],
        )
