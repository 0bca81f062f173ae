"""Fault injection that simulates a cluster failure between two of a job's writes."""

from __future__ import annotations

from collections.abc import Callable
from unittest.mock import patch

import pytest

from tallyward.sources.tables import Table


def run_with_injected_failure(
    job: Callable[[], object], table: str, committed: bool = False
) -> None:
    """Run the job and make it fail just before its next commit to ``table``, or just after if ``committed``."""
    original_commit = Table._commit

    def failing_commit(self: Table, *args: object) -> None:
        if committed or not self.path.endswith(table):
            original_commit(self, *args)
        if self.path.endswith(table):
            raise InterruptedError("stopped for the test")

    with patch.object(Table, "_commit", failing_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        job()
