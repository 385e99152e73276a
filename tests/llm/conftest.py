import pytest


@pytest.fixture(scope="package")
def cluster(spark):
    """Return a factory for Spark sessions that plan queries on small tables as if they were large."""

    def create_session(settings=None):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 3)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
        for setting, value in (settings or {}).items():
            session.conf.set(setting.key, value)
        return session

    return create_session
