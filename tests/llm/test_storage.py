from __future__ import annotations

from tallyward.llm.storage import BATCH_BYTES_SETTING, use_small_batches


def test_sets_small_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "16m")
    use_small_batches(default_session)
    use_small_batches(configured_session)
    assert [
        session.conf.get(BATCH_BYTES_SETTING)
        for session in (default_session, configured_session)
    ] == ["2m", "16m"]
