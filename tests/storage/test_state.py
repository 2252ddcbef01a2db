import pytest

from tarnhouse.storage.state import StateFile


def test_load_ignores_partially_written_revision(spark, tmp_path):
    state = StateFile(spark, str(tmp_path))
    state.save(state.load(), colour="blue")
    (tmp_path / "_state.0.json").write_text('{"revision": 2, "colour": "gre')
    assert state.load() == {"revision": 1, "colour": "blue"}
    state.save(state.load(), colour="green")
    assert state.load() == {"revision": 2, "colour": "green"}


def test_save_detects_concurrent_write_conflict(spark, tmp_path):
    state = StateFile(spark, str(tmp_path))
    snapshot = state.load()
    state.save(snapshot, writer="first")
    with pytest.raises(RuntimeError, match="another writer"):
        state.save(snapshot, writer="second")
