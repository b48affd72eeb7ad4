"""Fault injection helpers for failing a job at a chosen point."""

from collections.abc import Callable


class Stop(Exception):
    """Raised by a test to simulate a failure."""


def fail_once(
    monkeypatch,
    target: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
):
    """Patch a function to raise on the first call whose positional arguments satisfy `when`.

    If `after` is true, the original function runs before the failure is raised.
    """
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise Stop(f"stopped at {name}")

    monkeypatch.setattr(target, name, wrapper)
