"""Cleanup runs after materialization on a cluster and is throttled to avoid slowing jobs down."""

from unittest.mock import Mock

from tastevote import workspace
from tastevote.housekeeping import CleanupScheduler, run_jvm_command


def test_cleanup_triggers_gc_and_throttles_next_call(spark):
    jvm_object = spark._jvm.java.util.ArrayList()
    weak_ref = spark._jvm.java.lang.ref.WeakReference(jvm_object)
    spark.sparkContext._gateway._gateway_client.garbage_collect_object(
        jvm_object._target_id, enqueue=False
    )
    scheduler = CleanupScheduler(time_share=1e-6)
    assert scheduler.clean_up(spark) and weak_ref.get() is None
    assert not scheduler.clean_up(spark)


def test_unsupported_jvm_command_returns_none(spark):
    assert "VM" in run_jvm_command(spark, "vmVersion")
    assert run_jvm_command(spark, "noSuchCommand") is None


def test_materialize_triggers_cleanup_only_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_housekeeper", scheduler := Mock())
    workspace.materialize(spark.range(3))
    scheduler.clean_up.assert_not_called()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert workspace.materialize(spark.range(3)).count() == 3
    scheduler.clean_up.assert_called_once_with(spark)


def test_cleanup_can_be_disabled_by_config(spark, monkeypatch, set_conf):
    monkeypatch.setattr(workspace, "_housekeeper", scheduler := Mock())
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    set_conf("spark.tastevote.housekeeping", False)
    workspace.materialize(spark.range(3))
    scheduler.clean_up.assert_not_called()
