"""File storage in the shared directory for the trees of a boosting grid that is too large for one process.

Boosting never revisits a finished tree, so trees are written incrementally and tasks read them back one tree group
at a time for scoring. This requires a shared directory that Arrow can open.
"""

import pickle
from collections.abc import Callable, Hashable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortflow.models.splitting import Trees
from cohortflow.runtime import resolve_output_dir
from cohortflow.sources.folders import qualify_path
from cohortflow.sources.task_files import FileSystemResolver


def read_trees(paths: Sequence[str]) -> Trees:
    """Read trees from the given files and concatenate them in order."""
    resolver, stages = FileSystemResolver(), []
    for filesystem, location in map(resolver.locate, paths):
        with filesystem.open_input_stream(location) as stream:
            stages.append(Trees(*pickle.loads(stream.read())))
    return Trees.join(stages)


class FiledTrees(NamedTuple):
    """The file paths of a tree group's stages, and a slice selecting which trees to load."""

    paths: tuple[str, ...]
    chosen: slice = slice(None)

    def load(self, reader: Callable[[Sequence[str]], Trees] = read_trees) -> Trees:
        """Load the selected trees that have a positive ensemble weight."""
        trees = reader(self.paths).only(self.chosen)
        return trees.only(trees.say > 0)


class TreeWriter:
    """Writes trees to a new directory. ``written`` tracks the files written so far for each key."""

    def __init__(self, spark: SparkSession):
        self._folder = qualify_path(spark, resolve_output_dir(spark, None, "trees"))
        self._stores = FileSystemResolver()
        self._numbers = count()
        self.written: dict[Hashable, FiledTrees] = {}

    def append(self, key: Hashable, trees: Trees) -> None:
        path = f"{self._folder}/{next(self._numbers)}.trees"
        filesystem, location = self._stores.locate(path)
        if not self.written:
            filesystem.create_dir(location.rpartition("/")[0])
        with filesystem.open_output_stream(location) as stream:
            stream.write(pickle.dumps(tuple(trees)))
        self.written[key] = FiledTrees(
            (*self.written.get(key, FiledTrees(())).paths, path)
        )
