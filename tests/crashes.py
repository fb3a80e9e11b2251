"""Fault injection for making a job fail at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def crash_on(
    owner: type, method: str, when: Callable[..., bool], afterwards: bool = False
) -> Iterator[None]:
    """Inject and expect a failure at the call whose arguments satisfy ``when``, or just after it if ``afterwards``."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("planned crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="planned crash"
    ):
        monkeypatch.setattr(owner, method, inject_failure)
        yield
