from types import SimpleNamespace

import pytest

from tarnhouse.session import run_in_parallel
from tarnhouse.storage import files
from tarnhouse.storage.scratch import (
    materialize,
    scratch_scope,
    shared_folder,
    short_lived_shuffles,
)


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_in_parallel(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        paths = [path for df in scoped_dfs for path in df.inputFiles()]
        assert all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert unscoped_df.count() == 3


def test_shuffle_cleanup_stays_enabled_until_outermost_context_exits(spark):
    session = spark.newSession()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with short_lived_shuffles(session):
        with short_lived_shuffles(session):
            materialized_df = materialize(session.range(9).repartition(3))
        assert session.conf.get(conf_key) == "true"
    assert session.conf.get(conf_key) == "false" and materialized_df.count() == 9
