"""Shared fixtures and Hypothesis settings for the corpus operator tests."""

from functools import partial

import pytest
from hypothesis import settings

settings.register_profile("corpus", deadline=None, database=None, derandomize=True)
settings.load_profile("corpus")


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    """Use fewer shuffle partitions, since the operators run many small stages with per-partition overhead."""
    if "spark" in request.fixturenames:
        conf = request.getfixturevalue("spark").conf
        key = "spark.sql.shuffle.partitions"
        request.addfinalizer(partial(conf.set, key, conf.get(key)))
        conf.set(key, "3")
