"""Fault injection for testing how a job recovers after failing at a given step."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def inject_failure(owner, name: str, call: int = 1, after: bool = False):
    """Raise on call number ``call`` to ``owner.name`` and assert that the block fails with that error.

    The error is raised before the call runs, or once it completes if ``after`` is set.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield
