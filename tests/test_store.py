from pathlib import Path
from tempfile import gettempdir
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from leadmill import scratch
from leadmill.schemas import Table
from leadmill.sources import store as stores
from leadmill.sources.store import ConcurrentUpdateError, Store
from tests.support import columns, collect_tuples

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
LETTERS = Table("letters", {"id": "bigint", "text": "string"}, outbound=True)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "state", tmp_path / "out")


def notes(spark, **ids_by_text):
    return columns(spark, id=list(ids_by_text.values()), text=list(ids_by_text))


def stored(state, table=NOTES):
    return {text: key for key, text in collect_tuples(state.read(table), "id", "text")}


def test_commits_are_atomic_and_earlier_versions_remain_readable(
    spark, store, tmp_path
):
    with store.transaction() as txn:
        txn.replace_all({NOTES: notes(spark, a=1), LETTERS: notes(spark, b=2)})
        assert stored(txn) == {"a": 1}
        assert stored(store) == stored(store, LETTERS) == {}
    with store.transaction() as txn:
        txn.replace(NOTES, notes(spark, c=3))

    reopened = Store(spark, tmp_path / "state")
    assert (stored(reopened), stored(reopened, LETTERS)) == ({"c": 3}, {"b": 2})
    assert stored(reopened.snapshot(1)) == {"a": 1}
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["letters"]


def test_failed_transaction_removes_only_its_own_files(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.append(NOTES, notes(spark, a=1))
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace(NOTES, notes(spark, b=2))
        txn.marks["progress"] = 1 / 0
    assert stored(store) == {"a": 1}
    assert sorted(tmp_path.rglob("*")) == files_before


def test_rejects_second_of_two_concurrent_commits(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.transaction() as slow_txn:
        slow_txn.replace(NOTES, notes(spark, slow=1))
        with Store(spark, store.root).transaction() as fast_txn:
            fast_txn.replace(NOTES, notes(spark, quick=1))
    assert stored(store) == {"quick": 1}


def test_exclusive_scope_detects_concurrent_write_between_transactions(spark, store):
    def commit_version_marker(target_store):
        with target_store.transaction() as txn:
            txn.marks["version"] = txn.version

    with store.exclusive(0):
        commit_version_marker(store)
        commit_version_marker(store)
        commit_version_marker(Store(spark, store.root))
        with pytest.raises(ConcurrentUpdateError):
            commit_version_marker(store)
    for _ in range(10):
        commit_version_marker(store)
    assert Store(spark, store.root).snapshot().marks == {"version": 13}


def test_put_overwrites_only_the_named_part(spark, store):
    with store.transaction() as txn:
        txn.put(NOTES, "monday", notes(spark, a=1))
        txn.put(NOTES, "tuesday", notes(spark, b=2))
        txn.put(NOTES, "monday", notes(spark, c=3))
    assert stored(store) == {"b": 2, "c": 3}


def test_latest_upsert_wins_before_and_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_UPSERTS", 2)
    with store.transaction() as txn:
        txn.replace(NOTES, notes(spark, a=1, b=2))
        txn.upsert(NOTES, notes(spark, c=2, d=3))
        txn.upsert(NOTES, notes(spark, e=3))
        assert (stored(txn), len(txn.live_folders())) == ({"a": 1, "c": 2, "e": 3}, 3)
        txn.upsert(NOTES, notes(spark, f=1))
        assert (stored(txn), len(txn.live_folders())) == ({"f": 1, "c": 2, "e": 3}, 1)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(scratch.materialize(spark.range(3), "lasting"))
    with scratch.scratch_scope(spark):
        scoped_path = get_file_path(scratch.materialize(spark.range(3), "passing"))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master):
        sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=sc)

    assert (
        scratch._get_checkpoint_root(make_fake_session("local[2]"))
        == Path(gettempdir()).as_uri()
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(make_fake_session("yarn"), "anything")


def test_state_and_compact_scopes_use_stronger_compression_and_other_tables_keep_snappy(
    spark, store
):
    def get_size_bytes(table_df):
        return sum(
            Path(urlparse(file).path).stat().st_size for file in table_df.inputFiles()
        )

    df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    with store.transaction() as txn:
        state_df = txn.append(NOTES, df)
        outbound_df = txn.append(LETTERS, df)
    with scratch.scratch_scope(spark, compact=True):
        scratch_dfs = scratch.materialize(df, "rows"), scratch.materialize_with_cleanup(
            spark, lambda: df, "rows"
        )
        assert max(
            map(get_size_bytes, (state_df, *scratch_dfs))
        ) < 0.7 * get_size_bytes(outbound_df)
    default_codec_df = outbound_df.union(scratch.materialize(df, "rows"))
    assert all(
        file.endswith(".snappy.parquet") for file in default_codec_df.inputFiles()
    )
