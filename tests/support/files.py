"""Helpers for inspecting a job's output files and injecting failures mid-run."""

from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def get_data_file_mtimes(data_dir):
    """Return the modification time of every file that Spark would read under a directory."""
    data_files = (
        path
        for path in data_dir.rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    )
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns for path in data_files
    }


@contextmanager
def stopping_at(owner, method, call=1):
    """Inject a crash on invocation number ``call`` of a method and assert that the block fails with it."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, crash_on_nth_call)
        yield
