"""Fault injection helpers that crash a job just before or after a commit."""

from unittest.mock import patch

from hourbook.files import Folder


class Stopped(Exception):
    """Simulated application crash."""


def fail_before_commit(path_suffix: str):
    """Return a patch that fails writes to ``path_suffix`` after writing data but before commit."""
    commit = Folder.create_text

    def commit_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(path_suffix):
            raise Stopped(path_suffix)
        commit(folder, name, text)

    return patch.object(Folder, "create_text", commit_or_fail)


def fail_after_commit(path_suffix: str):
    """Return a patch that fails a job right after a commit to a path ending in ``path_suffix``."""
    commit = Folder.create_text

    def commit_then_fail(folder: Folder, name: str, text: str) -> None:
        commit(folder, name, text)
        if folder.path.endswith(path_suffix):
            raise Stopped(path_suffix)

    return patch.object(Folder, "create_text", commit_then_fail)
