"""Fault injection to simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped(
    owner: object, function: str, *, at_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) call number ``at_call`` to ``function`` and assert the block raises it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(owner, function, inject_failure)
        yield
