"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillwise.sources import folders


@contextmanager
def stopped_at(suffix: str, after: bool = False) -> Iterator[None]:
    """Expect an injected failure just before (or after) publishing a path ending in ``suffix``."""
    original_rename = folders._rename

    def rename_with_failure(fs, source, target):
        is_failure_point = target.toString().endswith(suffix)
        if after or not is_failure_point:
            original_rename(fs, source, target)
        if is_failure_point:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "_rename", rename_with_failure)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
