"""State-store choice for streaming queries whose state grows with the data."""

from __future__ import annotations

import contextlib

from pyspark.sql import SparkSession

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: With this, a trigger stores the changes of RocksDB state instead of whole files.
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextlib.contextmanager
def disk_backed_state(spark: SparkSession):
    """Start queries inside this block with RocksDB state, if the session
    still uses the default heap-backed store.

    The heap-backed store keeps all state in executor memory, which a
    de-duplication state growing with the feed eventually exhausts; RocksDB
    keeps it on local disk with bounded memory and checkpoints it the same
    way. A query records its provider in its checkpoint when it first starts,
    so the setting only needs to hold while `start()` runs; the session's
    own value is restored afterwards. A provider the session chose itself is
    left alone, and so is its choice of what a trigger stores.
    """
    current = spark.conf.get(PROVIDER_CONF, HEAP_PROVIDER)
    if current != HEAP_PROVIDER:
        yield
        return
    changelog = spark.conf.get(CHANGELOG_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set(CHANGELOG_CONF, changelog or "true")
    try:
        yield
    finally:
        spark.conf.set(PROVIDER_CONF, current)
        if changelog is None:
            spark.conf.unset(CHANGELOG_CONF)
