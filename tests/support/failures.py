"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from crewledger.storage.paths import StoragePath


@contextmanager
def stopped_at(log_record: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) a log record write and assert the job raises it.

    ``log_record`` is the record's path suffix. The rows it covers are already written at that point.
    """
    original_create_text = StoragePath.create_text

    def failing_create_text(path: StoragePath, text: str) -> None:
        should_fail = str(path).endswith(log_record)
        if after or not should_fail:
            original_create_text(path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(StoragePath, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
