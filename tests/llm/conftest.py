import pytest

from marginfold.operators import joins
from tests.helpers import settings


@pytest.fixture
def too_large_to_broadcast(spark, monkeypatch):
    """Disable broadcast joins so that every lookup uses a salted shuffle join, as it would on a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
