import pytest

from tests.faults import fail_before_second_commit


@pytest.fixture(scope="module")
def unreliable_storage():
    with pytest.MonkeyPatch.context() as monkeypatch:
        fail_before_second_commit(monkeypatch)
        yield
