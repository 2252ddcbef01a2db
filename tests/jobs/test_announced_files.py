"""Tests for the per-row cost of ingesting files from file notifications."""

from tarnhouse.session import create_local_dataframe
from tarnhouse.streaming.bronze import FILE_NOTIFICATION_SCHEMA, AnnouncedFiles
from tests.support import to_multiset


def test_delivery_name_is_computed_per_file_not_per_row(spark, tmp_path, monkeypatch):
    (tmp_path / "monday.csv").write_text("amount\n1\n2\n")
    job = AnnouncedFiles(spark, str(tmp_path / "bronze"), columns=["amount"])
    stored_dfs = []
    monkeypatch.setattr(job, "_store", lambda df, batch: stored_dfs.append(df))
    job.apply(
        create_local_dataframe(
            spark, [[str(tmp_path / "monday.csv")]], FILE_NOTIFICATION_SCHEMA
        ),
        0,
    )

    [df] = stored_dfs
    assert to_multiset(df.select("amount", "delivery_name")) == to_multiset(
        [("1", "monday"), ("2", "monday")]
    )
    post_join_plan, _, pre_join_plan = (
        df._jdf.queryExecution().optimizedPlan().toString().partition("Join")
    )
    assert "regexp_extract" in pre_join_plan and "regexp_extract" not in post_join_plan
