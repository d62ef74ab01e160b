"""Fault injection that fails a job after it writes its rows and, by default, before it publishes the commit."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from reelyard.sources.files import HadoopFolder


@contextmanager
def stopped_at_commit(number=1, after_publishing=False):
    """Inject a failure at the enclosed job's `number`-th commit and assert that the job raises."""
    original_publish = HadoopFolder.publish
    commit_counter = count(1)

    def publish_or_fail(folder, name, text):
        should_fail = next(commit_counter) == number
        if after_publishing or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(HadoopFolder, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
