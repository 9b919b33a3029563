import pytest
from pyspark.sql import functions as F

from billsentry.sources.tables import KeyedTable, SummaryTable
from billsentry.sources.versions import VersionedFolder
from tests.builders import row_multiset, stop_before_publishing

SCHEMA = "key string, value bigint"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


def summed(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_only_committed_versions_are_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publishing("first") as first_version:
        assert folder.find("first") is None
    with stop_before_publishing(), folder.publishing("second"):
        pass
    assert (folder.current(), folder.find("second")) == (first_version, None)
    with folder.publishing("second") as second_version:
        pass
    assert list(folder.newest_first()) == [second_version, first_version]


def test_rejects_path_traversal_in_version_label(spark, tmp_path):
    with pytest.raises(ValueError), VersionedFolder(spark, str(tmp_path)).publishing(
        "../up"
    ):
        pass


@pytest.mark.parametrize("compact_after", [1, 32])
def test_upsert_replaces_all_rows_per_key_and_is_idempotent(
    spark, tmp_path, frame, compact_after
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    assert table.read().isEmpty()
    table.upsert(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), "one")
    snapshot_df = table.read()
    table.upsert(
        frame(("a", 6), ("a", 6), (None, 7)), "two", clear=frame(("b", 0), ("a", 0))
    )
    with stop_before_publishing():
        table.upsert(frame(("c", 8)), "lost")
    table.upsert(frame(("d", 9)), "three")
    table.upsert(frame(("b", 3)), "one")
    assert row_multiset(table.read()) == {
        ("a", 6): 2,
        ("c", 4): 1,
        ("d", 9): 1,
        (None, 7): 1,
    }
    assert snapshot_df.count() == 5


@pytest.mark.parametrize("compact_after", [1, 32])
def test_summary_table_aggregates_each_batch_exactly_once(
    spark, tmp_path, frame, compact_after
):
    table = SummaryTable(spark, str(tmp_path), SCHEMA, summed, compact_after)
    for label in ("one", "two", "two", "three", "three"):
        previous_df, added_df = table.add(frame(("a", 1), (label, 10)), label)
    assert row_multiset(summed(previous_df)) == {
        ("a", 2): 1,
        ("one", 10): 1,
        ("two", 10): 1,
    }
    assert row_multiset(added_df) == {("a", 1): 1, ("three", 10): 1}
    assert row_multiset(table.read(only=frame(("a", 0)).select("key"))) == {("a", 3): 1}


@pytest.mark.parametrize("n_keys", [0, 3, 200, 1500])
def test_key_lookup_returns_current_rows(spark, tmp_path, frame, n_keys):
    source_df = spark.range(3000).selectExpr(
        "nullif(string(id), '0') AS key", "id AS value"
    )
    with VersionedFolder(spark, str(tmp_path)).publishing("without-hashes") as version:
        source_df.filter("value % 2 = 1").selectExpr(
            "*", "1L AS _version"
        ).write.parquet(version.path)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(source_df.filter("value % 2 = 0"), "even")
    table.upsert(frame(("2", -2)), "later", clear=frame(("5", 0)))
    result_df = table.read(only=source_df.filter(f"value < {n_keys}"))
    expected = [-2 if value == 2 else value for value in range(n_keys) if value != 5]
    assert sorted(row.value for row in result_df.collect()) == sorted(expected)


def test_compacts_small_batches_without_rewriting_large_batch(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "id AS value"), "large"
    )
    table.upsert(frame(("1", -1)), "first", clear=frame(("2", 0)))
    for batch_index in range(3):
        table.upsert(frame(("3", -batch_index)), f"later-{batch_index}")

    result_df = table.read()
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {
        "000001-large",
        "000006-_since.2",
        "000007-later-2",
    }
    assert sorted(result_df.filter("value < 5").collect()) == [
        ("0", 0),
        ("1", -1),
        ("3", -2),
        ("4", 4),
    ]
    assert table.has("first") and table.latest_label() == "later-2"
