"""Session settings."""

from __future__ import annotations

from reelyard.session import configure


def test_tasks_read_bounded_amounts(spark):
    """Large settings are lowered, so that a task's memory stays bounded; smaller ones stay."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    session = spark.newSession()
    for given, expected in (("128m", ["32m", "16m"]), ("4m", ["4m", "4m"])):
        for name in names:
            session.conf.set(name, given)
        configure(session)
        assert [session.conf.get(name) for name in names] == expected
