"""Tests for incremental append and upsert tables."""

from mailsift.sources.incremental import (
    IDS_PER_RANGE,
    AppendTable,
    UpsertTable,
    partition_by_id_range,
)
from mailsift.sources.tables import read_table
from tests.helpers import create_dataframe, sorted_rows, stopping


def test_batch_write_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    df = create_dataframe(spark, key=[1, 2])
    table = AppendTable(spark, str(tmp_path), df.schema)
    with stopping(after_marker=False):
        table.write(df, 0)
    assert table.read().collect() == []

    table.write(df, 0)
    table.write(df, 0)
    assert sorted_rows(table.read()) == [(1,), (2,)]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    batches = [{1: "a", 2: "b", 3: "c"}, {2: "d"}, {2: None, 4: "e"}, {1: "f"}]
    schema = create_dataframe(spark, key=[1], value=["a"]).schema
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)

    expected = {}
    for batch_id, batch in enumerate(batches):
        previous_rows = sorted(expected.items())
        expected |= batch
        table.write(
            create_dataframe(spark, key=list(batch), value=list(batch.values())),
            batch_id,
        )
        assert sorted_rows(table.read()) == sorted(expected.items())
        assert sorted_rows(table.read(as_of=batch_id - 1)) == previous_rows
    assert not [name for name in table.read().inputFiles() if "/000000000001-" in name]


def test_only_affected_partitions_are_read_and_compacted(spark, tmp_path):
    keys = [1, IDS_PER_RANGE + 1, 2 * IDS_PER_RANGE + 1]
    initial_df = create_dataframe(spark, key=keys, value=["a", "b", "c"])
    updates_df = create_dataframe(spark, key=keys[1:2], value=["d"])
    table = UpsertTable(
        spark,
        str(tmp_path),
        initial_df.schema,
        ["key"],
        partition_by_id_range("key"),
        compact_every=2,
    )
    table.write(initial_df, 0)
    table.write(updates_df, 1)
    assert all(
        "table_part=1/" in name
        for name in table.read(parts=table.parts_of(updates_df)).inputFiles()
    )

    for _ in range(2):
        table.write(create_dataframe(spark, key=[3 * IDS_PER_RANGE], value=["e"]), 2)
        assert [value for _, value in sorted_rows(table.read())] == ["a", "d", "c", "e"]
    assert sorted(path.name for path in tmp_path.glob("snapshots/*2-*/table*")) == [
        "table_part=1",
        "table_part=3",
    ]
