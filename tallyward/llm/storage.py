"""Helpers for direct file I/O from tasks, on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark location (an absolute path or unescaped URI) to an Arrow file system and path."""
    scheme, path = re.fullmatch(r"(?:(\w+):)?(.*)", location).groups("file")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, safe='/:@')}"
    )


@contextmanager
def scratch_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary folder under ``parent`` for a single task attempt, and delete it on exit."""
    file_system, path = resolve_filesystem(parent)
    scratch_path = f"{path}/scratch-{uuid.uuid4().hex}"
    file_system.create_dir(scratch_path)
    try:
        yield fs.SubTreeFileSystem(scratch_path, file_system)
    finally:
        file_system.delete_dir(scratch_path)
