"""Repaired dead letters are published once."""

from quill.operators.repairs import DEAD, PUBLISHED
from quill.plans import messages
from quill.sources.versions import VersionedTables


def test_a_rerun_publishes_nothing_again(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    for _ in range(2):
        letters = messages.dead_letter_replay(spark, sf001, store)
        passing = letters.where("reason is null").count()
        tables = VersionedTables(spark, store)
        published = tables.read(PUBLISHED)
        assert 0 < passing == published.count() == published.where("run = 1").count()
        assert tables.read(DEAD).count() == letters.count() - passing > 0
    key, value = published.select("key", "value").first()
    assert key.decode().isdigit() and key in value
