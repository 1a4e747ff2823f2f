"""Fault injection for crash recovery tests."""

from __future__ import annotations

from unittest import mock

from touchline.storage import files


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_marker(path_substring=""):
    """Crash a job between writing its data and a marker whose path contains `path_substring`."""
    write_text = files.write_text

    def write_or_crash(spark, path, text=""):
        if path_substring in path:
            raise SimulatedCrash(path)
        write_text(spark, path, text)

    return mock.patch.object(files, "write_text", write_or_crash)
