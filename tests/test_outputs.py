from datetime import date

import pytest

from streamtally.sources import outputs
from streamtally.sources.history import DailyTally, OutcomeHistory
from streamtally.sources.locations import Location
from streamtally.sources.outputs import AppendTable, KeyedTable, read_output
from tests.comparing import assert_rows
from tests.frames import create_df

PAIR_SCHEMA = "key string, n bigint"
OUTCOME_SCHEMA = "label string, is_valid boolean, ts timestamp_ntz"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_append_table_writes_plain_parquet_idempotently(spark, folder):
    table = AppendTable(folder, PAIR_SCHEMA)
    for batch_id, n in [(0, 1), (1, 1), (1, 99)]:
        table.append(create_df(spark, [("a", n)], PAIR_SCHEMA), batch_id)
    assert_rows(spark.read.parquet(folder.path), [("a", 1, 0), ("a", 1, 1)])
    with pytest.raises(ValueError, match="stored history"):
        AppendTable(folder, "key string, n string")


def test_history_keeps_duplicates_and_ignores_empty_batches(spark, folder):
    history = OutcomeHistory(folder)
    row = ("Fox", True, None)
    for day, rows in [(MONDAY, [row, row]), (TUESDAY, []), (MONDAY, [row])]:
        history.append(day, create_df(spark, rows, OUTCOME_SCHEMA))
    assert_rows(OutcomeHistory(folder).read(), [(MONDAY, *row)] * 3)
    assert len(folder.names()) == 2


@pytest.mark.parametrize(
    "schema",
    [
        "label string, is_valid boolean",
        "label string, is_valid boolean, ts timestamp_ntz, extra int",
        "label string, is_valid int, ts timestamp_ntz",
    ],
)
def test_history_rejects_schema_mismatch(spark, folder, schema):
    with pytest.raises(ValueError, match="columns"):
        OutcomeHistory(folder).append(MONDAY, create_df(spark, [], schema))


def test_compaction_preserves_upserts(spark, folder, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(folder, PAIR_SCHEMA, ["key"])
    expected = {}
    for version, key in enumerate(["a", None, "b", "a", None, "c", "b", "a"]):
        table.upsert(create_df(spark, [(key, version)], PAIR_SCHEMA), version)
        expected[key] = version
        assert_rows(table.read(), expected.items())
    table.upsert(create_df(spark, [("a", -1)], PAIR_SCHEMA), 7)
    lookup_keys_df = create_df(spark, [("a",), ("a",), (None,), ("new",)], "key string")
    assert_rows(table.read(matching=lookup_keys_df), [("a", 7), (None, 4)])
    assert_rows(read_output(folder), expected.items())


def test_compaction_preserves_deletes(spark, folder, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_LIVE_VERSIONS", 2)
    table = KeyedTable(folder, "id bigint", ["id"])
    table.upsert(spark.range(5000), 0)
    for version in (1, 2, 3):
        table.upsert(spark.range(version - 1, version), version, removes=True)
        assert_rows(read_output(folder), zip(range(version, 5000)))


def test_keyed_table_deletes_only_its_own_old_versions(spark, folder):
    df = create_df(spark, [("a", 1)], PAIR_SCHEMA)
    KeyedTable(folder, PAIR_SCHEMA, ["key"]).replace(df, 0)
    table = KeyedTable(folder, PAIR_SCHEMA, ["key"])
    for version in (1, 2, 3, 4):
        table.replace(df, version)
    assert folder.names() == [f"version={number:012d}-since-0" for number in (0, 3, 4)]


def test_failed_merge_preserves_last_committed_tally(spark, folder, fail_once):
    def merge(day):
        counts_df = create_df(
            spark, [(None, 4, 1)], "key string, attempts bigint, successes bigint"
        )
        return DailyTally(folder, "key string").merge(day, counts_df)

    tally = DailyTally(folder, "key string")
    assert merge(TUESDAY)
    fail_once(Location, "move_to")
    with pytest.raises(OSError):
        merge(MONDAY)
    assert tally.merged_days() == [TUESDAY]
    assert_rows(tally.read(), [(None, 4, 1, 25.0, TUESDAY, TUESDAY)])

    assert [merge(MONDAY), merge(MONDAY), merge(TUESDAY)] == [True, False, False]
    assert_rows(tally.read(), [(None, 8, 2, 25.0, MONDAY, TUESDAY)])
