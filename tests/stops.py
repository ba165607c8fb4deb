"""Fault injection helpers that crash a job after it writes its data but before it publishes it."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from jamline.sources.filesystem import SharedPath


@contextmanager
def stopped_before_publishing(version_file: str):
    """Inject a failure just before a path ending in ``version_file`` is published, and assert that the job raises."""
    original_publish = SharedPath.publish_text

    def publish_or_fail(path: SharedPath, text: str) -> None:
        if str(path).endswith(version_file):
            raise InterruptedError("staged stop")
        original_publish(path, text)

    with patch.object(SharedPath, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="staged stop"
    ):
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under the directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
