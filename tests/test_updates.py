"""Test stint update ingestion and upserts using synthetic messages, many intentionally invalid."""

from datetime import timedelta

import pytest

from capshare.plans.updates import (
    CORRECTED_STINTS,
    validate_updates,
    ingest_stint_updates,
    upsert_stint_updates,
)
from capshare.sources.season_table import SeasonTable
from capshare.sources.tables import STINT_UPDATES
from tests.helpers import NOON, assert_rows, write_table
from tests.league import STINTS, make_update, write_league

STATUS_BY_PAYLOAD = {
    '{"team": " T ", "name": "\\u00c9", "points": -9223372036854775808, "Age": "x"}': "ok",
    '{"name": "", "team": "", "points": null, "positions": 5, "more": {"age": 1.5}}': "ok",
    None: "malformed",
    '{"name": "A", "team": "T"': "malformed",
    '[{"name": "A", "team": "T"}]': "malformed",
    "{}": "no_identity",
    '{"name": 7, "team": "T", "points": "x"}': "no_identity",
    '{"name": "A", "team": null}': "no_identity",
    **{
        f'{{"name": "A", "team": "T", "points": {number}}}': "bad_number"
        for number in ['"7"', '""', "7.0", "1e2", "true", "[7]", 2**63]
    },
}


def test_ingest_validates_and_deduplicates_messages(spark, tmp_path):
    messages = [
        dict(update_id=i, player_id=1, payload=text)
        for i, text in enumerate(STATUS_BY_PAYLOAD)
    ]
    output_dir = str(tmp_path / "output")
    for batch in (messages[:5] * 2, messages, messages):
        data_dir = write_table(tmp_path / "data", STINT_UPDATES, batch)
        ingested_df = ingest_stint_updates(spark, data_dir, output_dir)

    assert_rows(
        ingested_df.select("update_id", "status"), enumerate(STATUS_BY_PAYLOAD.values())
    )
    parsed_df = ingested_df.select("name", "team", "points").dropna(how="all")
    assert_rows(parsed_df, [("É", " T ", -(2**63)), ("", "", None)])
    quarantined_df = spark.read.parquet(
        f"{output_dir}/stint_updates/outcome=quarantined/year=2019"
    )
    assert_rows(
        quarantined_df.select("payload", "status"), list(STATUS_BY_PAYLOAD.items())[2:]
    )


def test_validation_status_is_independent_of_payload_size(spark, tmp_path):
    cases = [
        case
        for n in (30, 1_200, 60_000)
        for case in [
            (f'"{"k" * n}": 1', "ok"),
            (f'"{"k" * n}\\q": 1', "malformed"),
            (f'"other": {"[" * n}{"]" * n}', "ok"),
            (f'"positions": {"[" * n}{"]" * n}', "ok"),
            (f'"other": {"[" * n}1,{"]" * n}', "malformed"),
            (f'"other": [{"9" * n}, 0.{"9" * n}]', "ok"),
            (f'"points": {"9" * n}', "bad_number"),
            (f'"points": {"[" * n}{"]" * n}', "bad_number"),
            ('"cut": "' + '\\"' * 10 * n, "malformed"),
        ]
    ]
    payloads = [
        f'{{"name": "É", "team": "T", {member}, "age": 7}}' for member, _ in cases
    ]
    data_dir = write_table(
        tmp_path, STINT_UPDATES, [dict(player_id=1, payload=p) for p in payloads]
    )
    assert_rows(
        validate_updates(STINT_UPDATES.load(spark, data_dir)).select(
            "update_id", "status", "name", "age"
        ),
        [
            (i, s, *(("É", 7) if s == "ok" else (None, None)))
            for i, (_, s) in enumerate(cases)
        ],
    )


def make_voles_record(points):
    return {"name": "Renamed", "team": "VOLES", "points": points}


MESSAGES = [
    make_update(
        1, 2019, make_voles_record(1), update_id=1, landed_at=NOON + timedelta(1)
    ),
    make_update(
        1, 2019, make_voles_record(2), update_id=2, landed_at=NOON + timedelta(1)
    ),
    make_update(1, 2019, make_voles_record(3), update_id=3),
    make_update(1, 2012, make_voles_record(None), update_id=4),
    make_update(None, 2019, make_voles_record(5), update_id=5),
]
TARGET_STINTS = [*STINTS[:2], STINTS[-1]] * 2
EXPECTED_MERGED_ROWS = [(2019, "VOLES", 2, 2), (2012, "VOLES", None, 4)]
EXPECTED_MERGED_ROWS += [(2019, "GREBES", 50, None), (2019, None, 10, None)] * 2


def select_compared_columns(df):
    return df.select("year", "team", "points", "update_id")


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, tmp_path):
    for batch in (MESSAGES[1:2], MESSAGES[2:], MESSAGES[:1]):
        data_dir = write_league(tmp_path / "data", TARGET_STINTS, updates=batch)
        merged_df = upsert_stint_updates(spark, data_dir, f"{tmp_path}/output")
    assert_rows(select_compared_columns(merged_df), EXPECTED_MERGED_ROWS)


def test_upsert_interrupted_during_publish_loses_no_rows(spark, tmp_path, monkeypatch):
    data_dir = write_league(tmp_path / "data", TARGET_STINTS, updates=MESSAGES)
    output_dir = f"{tmp_path}/output"
    original_replace = SeasonTable.replace

    def truncate_partitions_and_crash(table, df, seasons):
        original_replace(table, df.limit(0), seasons)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SeasonTable, "replace", truncate_partitions_and_crash)
        upsert_stint_updates(spark, data_dir, output_dir)

    table = SeasonTable(spark, f"{output_dir}/corrected_stints", CORRECTED_STINTS)
    assert_rows(select_compared_columns(table.read()), EXPECTED_MERGED_ROWS)
    assert_rows(
        select_compared_columns(upsert_stint_updates(spark, data_dir, output_dir)),
        EXPECTED_MERGED_ROWS,
    )
    assert_rows(
        select_compared_columns(spark.read.parquet(table.path)), EXPECTED_MERGED_ROWS
    )
