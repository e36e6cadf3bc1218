"""Tests for the scratch location of intermediate tables and for session configuration."""

from types import SimpleNamespace

import pytest

from penstock.session import configure
from penstock.sources.files import SCRATCH_DIR_CONF_KEY, scratch_path
from penstock.sources.tables import materialise


def test_materialise_writes_to_shared_scratch_dir(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialised_df.count() == 3
    assert all(
        scratch_dir.removeprefix("file:") in file
        for file in materialised_df.inputFiles()
    )


def test_scratch_path_raises_on_cluster_without_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF_KEY):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "numbers")


def test_configure_enforces_utc_and_preserves_tuning_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
