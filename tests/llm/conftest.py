"""Fixtures for the corpus tests."""

import pytest

from hirevault.operators import joins


@pytest.fixture
def nothing_is_small(monkeypatch, several_partitions):
    """Disable broadcasting to force the shuffle and salted joins used for a large corpus."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
