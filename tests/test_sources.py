import gzip
from datetime import datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from capshare.operators.columns import MissingColumnError
from capshare.runtime import (
    broadcast_if_small,
    collect_small,
    is_small,
    create_inline_df,
    get_checkpoint_dir,
)
from capshare.sources.csv_files import read_csv, write_csv
from capshare.sources.season_files import (
    RECORDS_PER_FILE,
    read_season_records,
    write_season_records,
)
from tests.helpers import INF, NAN, assert_rows

# Synthetic strings covering CSV parsing edge cases.
TEXTS = [
    "a,b",
    '"',
    '""',
    'say "hi", ok',
    "back\\",
    '\\"',
    "\\N",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    " padded ",
    " ",
    "\t",
    "NA",
    "null",
    "NaN",
    "#first",
    "é😀",
    "x" * 100_000,
]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    rows = [(text, 2**63 - 1 - i, numbers[i % 3], text) for i, text in enumerate(TEXTS)]
    edge_rows = [("", 1, NAN, None), (None, 2, INF, ""), (None, None, None, None)]
    df = create_inline_df(
        spark, rows + edge_rows, "first string, id long, x double, last string"
    )
    write_csv(df.limit(1), str(tmp_path / "csv"))
    write_csv(df, str(tmp_path / "csv"))

    loaded_rows = read_csv(spark, str(tmp_path / "csv"), df.schema).collect()

    null_rows = [(None, row_id, None, None) for row_id in (1, 2, None)]
    assert sorted(map(tuple, loaded_rows), key=repr) == sorted(
        rows + null_rows, key=repr
    )


def test_read_csv_resolves_columns_by_name_and_validates_headers(spark, tmp_path):
    schema = StructType.fromDDL("year int, name string")
    (tmp_path / "a.csv").write_text('Name,note,Year\n"Lee, Ann",x,2019\n')
    assert_rows(read_csv(spark, str(tmp_path), schema), [(2019, "Lee, Ann")])
    assert dict(read_csv(spark, str(tmp_path)).dtypes)["Year"] == "int"
    with pytest.raises(MissingColumnError, match="salary"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("salary long"))

    (tmp_path / "b.csv").write_text("note,Name,Year\nx,Bo,2018\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_read_season_records_prunes_partitions(spark, tmp_path):
    expected_row = (2019, "", ["b", None, "a"], datetime(2019, 3, 31, 2, 30, 0, 123456))
    schema = "year int, name string, positions array<string>, landed_at timestamp_ntz"
    df = create_inline_df(spark, [expected_row, (2018, None, None, None)], schema)
    write_season_records(df, f"{tmp_path}/feed")
    # Corrupt the 2018 partition so the read fails unless it is pruned.
    (tmp_path / "feed/year=2018/broken.json").write_text("{")

    assert_rows(
        read_season_records(spark, f"{tmp_path}/feed", df.schema, [2019, 2020]),
        [expected_row],
    )
    assert read_season_records(spark, f"{tmp_path}/feed", df.schema, [2020]).isEmpty()


def test_season_records_are_written_to_small_gzip_files_without_shuffle(
    spark, tmp_path
):
    n_records = RECORDS_PER_FILE + 1
    sc = spark.sparkContext
    df = spark.range(0, n_records, 1, 1).selectExpr(
        "2019 AS year", "id AS made_field_goals"
    )
    sc.setLocalProperty("spark.jobGroup.id", "landing")
    write_season_records(df, str(tmp_path / "feed"))
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("landing"))
    assert [len(job.stageIds) for job in jobs] == [1]
    compressed = [path.read_bytes() for path in tmp_path.glob("feed/year=2019/part-*")]
    decompressed = list(map(gzip.decompress, compressed))
    assert sorted(content.count(b"\n") for content in decompressed) == [
        1,
        RECORDS_PER_FILE,
    ]
    assert 4 * sum(map(len, compressed)) < sum(map(len, decompressed))

    (tmp_path / "feed/year=2019/plain.json").write_text('{"made_field_goals": -1}\n')
    loaded_df = read_season_records(spark, str(tmp_path / "feed"), df.schema, [2019])
    assert sorted(loaded_df.collect()) == [
        (2019, goals) for goals in range(-1, n_records)
    ]


def test_size_is_checked_before_collecting_or_broadcasting(spark):
    df = spark.range(10)
    with pytest.raises(ValueError, match="over 9 rows"):
        collect_small(df, max_rows=9)
    assert is_small(df, max_rows=10) and not is_small(df, max_rows=9)
    assert not is_small(df.selectExpr("repeat('x', 4000000) AS wide"))
    assert_rows(broadcast_if_small(df, max_rows=10), df.collect())


def test_checkpoint_dir_is_required_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=mock_sc, conf={}))
