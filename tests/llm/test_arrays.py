import numpy as np
import pyarrow as pa
import pytest

from capshare.llm import arrays


def test_slices_preserve_rows_and_fit_size_limit_excluding_last_row(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = ["", "abc", "x" * 95, "de", "", "fghijkl", "mno", ""]
    batch = pa.record_batch({"text": texts})
    slices = [
        chunk["text"].to_pylist()
        for chunk in arrays.slice_text_batches([batch[:0], batch])
    ]
    assert sum(slices, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 10 for chunk in slices)


@pytest.mark.parametrize("tasks_per_lane", [2, 256])
def test_count_slots_sums_counts_across_tasks_and_task_groups(
    spark, monkeypatch, tasks_per_lane
):
    monkeypatch.setattr(arrays, "TASKS_PER_LANE", tasks_per_lane)
    df = spark.range(0, 1_000, 1, 6).selectExpr("id * id % 101 AS slot", "'' AS text")
    counts = arrays.count_slots(df, lambda batch: batch["slot"].to_numpy(), 150)
    assert (
        counts.tolist()
        == np.bincount(np.arange(1_000) ** 2 % 101, minlength=150).tolist()
    )


def test_limit_arrow_batch_size_caps_bytes_per_batch(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    df = spark.range(0, 2_000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    with arrays.limit_arrow_batch_size(spark):
        (max_batch_bytes,) = max(
            df.mapInArrow(get_batch_sizes, "n_bytes long").collect()
        )
    assert max_batch_bytes < 3 * arrays.SLICE_BYTES
