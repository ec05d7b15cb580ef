"""Fault injection helpers."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillcast.sources.store import Store

FAILURE_MESSAGE = "made-up failure"


@contextmanager
def failing_commit(load: int, committed: bool = False):
    """Inject and expect a failure just before ``load`` commits, or just after if ``committed`` is true."""
    original_commit = Store.commit

    def commit_or_fail(store: Store, **metadata):
        should_fail = store.loads == load
        if committed or not should_fail:
            original_commit(store, **metadata)
        if should_fail:
            raise RuntimeError(FAILURE_MESSAGE)

    with patch.object(Store, "commit", commit_or_fail), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        yield


def inject_failure(target, name: str):
    """Patch a function to raise ``RuntimeError`` on every call."""
    return patch.object(target, name, side_effect=RuntimeError(FAILURE_MESSAGE))
