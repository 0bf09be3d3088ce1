"""Stopping a job at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch


class Crash(RuntimeError):
    """Stands for the death of the application."""


@contextmanager
def crashing_after(owner, method, calls=1):
    """Within the block, the method does its work and then crashes, from the given call on."""
    original = getattr(owner, method)
    done = []

    def replacement(*arguments, **named):
        done.append(original(*arguments, **named))
        if len(done) >= calls:
            raise Crash(f"after {method}")
        return done[-1]

    with patch.object(owner, method, replacement):
        yield


def crash_after_first_call(function):
    """A stand-in that does the function's work on its first call, and crashes on every later one."""
    turns = iter([function])

    def replacement(*arguments):
        if work := next(turns, None):
            return work(*arguments)
        raise Crash(f"in {function.__name__}")

    return replacement
