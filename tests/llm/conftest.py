"""Fixtures for the corpus operators."""

import pytest

from rxlattice.llm.queries import read_piece_model


@pytest.fixture(scope="session")
def piece_model():
    return read_piece_model()


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins to exercise the join strategy used for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
