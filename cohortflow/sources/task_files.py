"""Executor-side file access through PyArrow, for datasets with many small files.

Spark's per-file planning, listing and commit overhead is partly single-threaded and exceeds the cost of processing
a short series.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType


class FileSystemResolver:
    """Resolves qualified Hadoop paths, caching one connection per file system."""

    def __init__(self):
        self._stores = {}

    def locate(self, path: str) -> tuple[FileSystem, str]:
        """Return the PyArrow file system for ``path`` and the corresponding path within it."""
        authority, absolute_path = re.fullmatch(
            r"(?s)(\w+:(?://[^/]*)?)(/.*)", path
        ).groups()
        if authority not in self._stores:
            uri = quote(re.sub("^s3[an]:", "s3:", authority), safe=":/@")
            self._stores[authority] = FileSystem.from_uri(f"{uri}/")
        fs, base_path = self._stores[authority]
        return fs, base_path.rstrip("/") + absolute_path

    def children(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(path, is_folder)`` for each direct child of ``folder``, skipping those Spark treats as hidden."""
        fs, fs_path = self.locate(folder)
        for child in fs.get_file_info(FileSelector(fs_path)):
            if not re.fullmatch(r"(?s)\..*|_[^=]*|.*\._COPYING_", child.base_name):
                yield f"{folder}/{child.base_name}", child.type == FileType.Directory
