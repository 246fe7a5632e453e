"""Helpers for injecting faults into a job and detecting which files it modified."""

from collections.abc import Callable
from pathlib import Path

from quayside.storage.files import write_marker


class Stopped(Exception):
    """Raised to simulate a process crash."""


def fail_before_marker(path_substring: str) -> Callable[..., None]:
    """Return a ``write_marker`` wrapper that fails after the data is written but before a matching marker is."""

    def write_or_fail(spark, path, text="", replace=False):
        if path_substring in path:
            raise Stopped(path)
        write_marker(spark, path, text, replace)

    return write_or_fail


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
