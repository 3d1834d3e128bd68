"""Test streaming jobs with late, duplicate and out-of-order data, and a crash in every batch."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from capshare.plans import listings_sql, stints_sql, updates_sql
from capshare.plans.caps import load_caps
from capshare.runtime import create_inline_df
from capshare.sources import files
from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    CAP_HISTORY,
    SALARY_PAGES,
    SALARY_ROWS,
    STINT_UPDATES,
)
from capshare.streaming import feeds, feeds_sql, listings
from capshare.streaming.jobs import REPLAY_BATCHES
from capshare.streaming.listings_sql import CRAWL_HEALTH, LEAGUE_PAYROLL
from capshare.streaming.sinks import UpsertTable, WeeklyLog
from tests.helpers import NOON, assert_matches_sql, assert_rows, write_table
from tests.league import CAP_LINES, STINTS
from tests.test_listings import FETCHES, RAW_ROWS
from tests.test_stints import EDGE_CASE_STINTS
from tests.test_updates import MESSAGES

WEEK = timedelta(7)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a runner that crashes each micro-batch between write and commit, then retries it."""

    def run_stream(job_cls, batches, expected_sql, **job_kwargs):
        job = job_cls(spark, f"{tmp_path}/landing", f"{tmp_path}/output", **job_kwargs)
        original_write = job_cls.write

        def write_and_crash(self, changes, batch_id):
            original_write(self, changes, batch_id)
            raise InterruptedError

        for i, batch in enumerate(batches):
            for table, records in batch.items():
                write_table(
                    f"{job.landing_dir}/{table.name}", table, records, f"part-{i}"
                )
            with monkeypatch.context() as patch:
                patch.setattr(job_cls, "write", write_and_crash)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    job.catch_up()
            job.catch_up()

        for table in job_cls.sources:
            all_records = [row for batch in batches for row in batch.get(table, [])]
            write_table(tmp_path, table, all_records)
        assert_matches_sql(job.result(), tmp_path, expected_sql)
        return job

    return run_stream


def test_season_stats(run):
    batches = [
        {ADVANCED_STINTS: STINTS[1:] + EDGE_CASE_STINTS},
        {BASIC_STINTS: STINTS[1:6] + EDGE_CASE_STINTS},
        {ADVANCED_STINTS: STINTS[:2], BASIC_STINTS: STINTS[:1]},
    ]
    run(feeds.SeasonStatsStream, batches, stints_sql.SEASON_STATS)


def test_distinct_stints(run):
    late_stints = [{**stint, "landed_at": NOON - 200 * WEEK} for stint in STINTS]
    position_variants = [
        {"positions": positions}
        for positions in (["C", "G"], ["G", "C"], [], [None], None)
    ]
    batches = [
        {BASIC_STINTS: stints + position_variants}
        for stints in (STINTS[3:] * 2, late_stints)
    ]
    run(feeds.DistinctStintsStream, batches, feeds_sql.DISTINCT_STINTS)


def test_corrections(run, spark):
    batches = [
        {STINT_UPDATES: [MESSAGES[1], MESSAGES[4]] * 2},
        {STINT_UPDATES: MESSAGES},
    ]
    job = run(feeds.StintCorrectionsStream, batches, updates_sql.LATEST_UPDATES)
    log_df = spark.read.parquet(f"{job.output_dir}/stint_updates")
    assert_rows(
        log_df.filter("outcome = 'quarantined'").select("status", "payload"),
        [("no_identity", MESSAGES[4]["payload"])],
    )


def test_feed_pairing(run):
    def with_delay(stint, delay):
        return {**stint, "landed_at": NOON + delay}

    out_of_window_delay = WEEK + timedelta(microseconds=1)
    batches = [
        {ADVANCED_STINTS: STINTS[-1:]},
        {
            ADVANCED_STINTS: STINTS[:4] * 2,
            BASIC_STINTS: [with_delay(STINTS[4], -WEEK), STINTS[0]],
        },
        {
            ADVANCED_STINTS: [STINTS[0], *STINTS[4:]],
            BASIC_STINTS: [with_delay(STINTS[0], WEEK)] * 3
            + [with_delay(STINTS[1], out_of_window_delay)],
        },
    ]
    run(feeds.FeedPairingStream, batches, feeds_sql.FEED_PAIRS)


def out_of_order_fetches():
    fetches = [{"fetch_id": i, **fetch} for i, fetch in enumerate(FETCHES)]
    return [{SALARY_PAGES: batch} for batch in (fetches[2:], fetches[1:2], fetches[:1])]


def test_salary_table(run, spark):
    job = run(
        listings.SalaryTableStream, out_of_order_fetches(), listings_sql.SALARY_TABLE
    )
    assert_rows(
        spark.read.parquet(f"{job.output_dir}/quarantine").groupBy("reason").count(),
        [("ragged_row", 2), ("unreadable_amount", 1), ("unusable_page", 4)],
    )


def test_crawl_health(run):
    run(listings.CrawlHealthStream, out_of_order_fetches(), CRAWL_HEALTH)


def test_league_payroll(run, spark, tmp_path):
    caps = load_caps(spark, write_table(tmp_path, CAP_HISTORY, CAP_LINES))
    batches = [{SALARY_ROWS: RAW_ROWS[4:] * 2}, {SALARY_ROWS: RAW_ROWS[:7]}]
    run(listings.LeaguePayrollStream, batches, LEAGUE_PAYROLL, caps=caps)


def test_empty_table_replay_preserves_session_conf_and_rejects_dir_reuse(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "500"})
    data_dir = write_table(tmp_path / "data", BASIC_STINTS, [])
    original_conf = spark.conf.getAll
    assert feeds.stream_dedup_stints(spark, data_dir, f"{tmp_path}/stream").isEmpty()
    assert spark.conf.getAll == original_conf
    with pytest.raises(FileExistsError):
        feeds.stream_dedup_stints(spark, f"{tmp_path}/other data", f"{tmp_path}/stream")


def test_replay_completes_when_interrupted_after_every_batch(
    spark, tmp_path, monkeypatch
):
    data_dir = write_table(tmp_path / "data", BASIC_STINTS, STINTS * 2)
    stream_dir = f"{tmp_path}/stream"
    original_move = files.move

    def move_and_crash(*args):
        original_move(*args)
        raise InterruptedError

    monkeypatch.setattr(files, "move", move_and_crash)
    for _ in range(REPLAY_BATCHES):
        with pytest.raises(InterruptedError):
            feeds.stream_dedup_stints(spark, data_dir, stream_dir)
    result_df = feeds.stream_dedup_stints(spark, data_dir, stream_dir).select(
        "player_id", "year", "team"
    )
    assert_rows(
        result_df,
        [(stint["player_id"], stint["year"], stint["team"]) for stint in STINTS],
    )


def test_feed_pairing_distributes_skewed_join_key_across_partitions(spark, tmp_path):
    job = feeds.FeedPairingStream.in_folder(spark, str(tmp_path))
    for table in job.sources:
        write_table(f"{job.landing_dir}/{table.name}", table, STINTS[:1] * 2_000)
    job.catch_up()
    partition_sizes = [
        n for _, n in job.result().groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4_000_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 800_000
    )


@pytest.mark.usefixtures("many_partitions")
def test_weekly_log_compacts_segments_and_prunes_files_by_week(spark, tmp_path):
    log = WeeklyLog(spark, str(tmp_path), "n int, week int", fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        log.append(
            create_inline_df(spark, [(batch_id, -1), (batch_id, batch_id)], log.schema),
            batch_id,
        )
    assert_rows(
        log.read(),
        [(batch_id, week) for batch_id in range(5) for week in (-1, batch_id)],
    )
    assert_rows(log.read(before=3, weeks={1, 2, 3}), [(1, 1), (2, 2)])
    segments = {path.split("/")[-2] for path in log.read().inputFiles()}
    assert segments == {"batches-0-3", "batches-4-4"}
    assert_rows(spark.read.parquet(*log.read(weeks={2}).inputFiles()), [(2, 2)])


def test_upsert_table_compacts_reuses_dirs_and_is_idempotent(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), 2
    )
    for batch_id in range(6):
        for _ in range(2):
            table.upsert(
                create_inline_df(spark, [(-1, 1), (batch_id, 1)], "key int, n long"),
                batch_id,
            )
        assert_rows(
            table.read(),
            [(-1, batch_id + 1), *((key, 1) for key in range(batch_id + 1))],
        )
    assert len(list(tmp_path.iterdir())) == 4
    with pytest.raises(ValueError, match="cannot take batch 0"):
        table.upsert(table.read(), 0)
