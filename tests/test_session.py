from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from ordermill import session
from tests.compare import settings


def make_fake_cluster_session(conf):
    context = Mock(master="yarn")
    context.getCheckpointDir.return_value = None
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_fake_cluster_session({}))


def test_defaults_do_not_override_user_config(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {key: "false"}):
        session.apply_defaults(spark)
        with session.temporary_defaults(spark, {key: "true"}):
            assert spark.conf.get(key) == "false"
        assert spark.conf.get(key) == "false"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), session.cached(df):
        raise ZeroDivisionError
    assert not df.is_cached
