"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


class SimulatedShutdown(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``SimulatedShutdown`` and assert that the block raises it.

    If ``when`` is given, only calls whose arguments satisfy that predicate raise.
    """
    original = getattr(owner, name)

    def raise_or_delegate(*args, **kwargs):
        if when is None or when(*args, **kwargs):
            raise SimulatedShutdown
        return original(*args, **kwargs)

    with patch.object(owner, name, raise_or_delegate), pytest.raises(SimulatedShutdown):
        yield
