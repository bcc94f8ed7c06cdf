"""Fault injection that simulates a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from marginbook.sources.files import Folder


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to ``table``, fail the next once its data files are written, and expect the block to raise."""
    write_json = Folder.write_json
    commit_counter = count()

    def write_or_fail(folder: Folder, name: str, value: dict) -> None:
        if folder.path.endswith(f"/{table}") and next(commit_counter) == after:
            raise InterruptedError("stopped by the test")
        write_json(folder, name, value)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "write_json", write_or_fail)
        yield
