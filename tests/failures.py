"""Fault injection helpers for testing how a job recovers after a restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stops_at(owner: object, name: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch ``owner.name`` to raise if ``when(*args)`` is true, and expect the block to fail."""
    original = getattr(owner, name)

    def failing_wrapper(*args, **kwargs):
        if when(*args):
            raise RuntimeError(_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield


def fail_before_write(module: object, path_substring: str):
    """Inject a failure before the module writes a document whose path contains the substring."""
    return stops_at(
        module, "write_document", lambda spark, path, document: path_substring in path
    )
