"""Growing many trees in the same passes over partitioned rows (Panda et al., 2009; Sparks et al., 2015).

MLlib fits one ensemble at a time, which for a boosting grid means over a hundred thousand passes. Here all candidates
and folds advance together. For each level, tasks sum histograms over their own rows, the sums are merged, and only
the chosen splits come back. At every size that is how roots are split, and the rows stay where they are.

Rows move only under small nodes that still have far to go (see ``subtrees``). The trees are the same either way.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import count
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortflow.models import histograms, splitting, subtrees
from cohortflow.models.splitting import Bank, Seating, Trees, concat_nodes
from cohortflow.models.subtrees import pack_rows
from cohortflow.models.tree_files import FiledTrees, TreeWriter
from cohortflow.operators.matrices import collect_by_key, reduce_by_key
from cohortflow.runtime import TaskLibrary, run_concurrently, get_checkpoint_dir

CHECKPOINT_EVERY = 10
JOIN_EVERY = 20
# Boosted trees go to files whenever the driver holds more finished nodes than this, about 24 MB.
HELD_NODES = 1_000_000
# A level whose histograms have no more cells than this is merged where it is fetched, which saves a shuffle.
FETCHED_CELLS = 400_000

# A part and a bank's number.
TreeGroupKey = tuple[int, int]
NodesByGroup = dict[TreeGroupKey, np.ndarray]


def grow(
    spark: SparkSession,
    blocks: RDD,
    banks: Sequence[Bank],
    baselines: Mapping[int, np.ndarray],
    sizes: Mapping[int, int],
) -> tuple[dict[TreeGroupKey, Trees | FiledTrees], DataFrame | None]:
    """Per part and bank, the trees of one stage after the other; and the table of the deep forests' subtrees.

    ``blocks`` holds ``(part, (bins, labels, draws))``, ``baselines`` each part's label means and ``sizes`` its rows.
    Banks that need different kinds of passes run side by side, so that none waits for another's.
    """
    get_checkpoint_dir(spark)
    settings = {
        (part, n): (bank, baselines[part][bank.label])
        for n, bank in enumerate(banks)
        for part in sizes
    }
    tasks = _histogram, _rows_by_parcel, _errors, _advance
    on_blocks = {task.__name__: partial(_on_block, settings, task) for task in tasks}
    library = TaskLibrary(
        blocks.context, on_blocks | {"decide": partial(_decide, settings)}
    )
    by_pace, parcel_numbers = {}, count(1)
    for name, (bank, _) in settings.items():
        by_pace.setdefault(
            (bank.rule.bagged, bank.rule.reviews, subtrees.can_offload_subtrees(bank)),
            {},
        )[name] = settings[name]

    def grow_alike(own_settings):
        passes = _Passes(blocks, own_settings, library)
        try:
            return _grow_stages(spark, passes, sizes, parcel_numbers)
        finally:
            passes.release()

    grown, tables = zip(
        *run_concurrently(spark, [partial(grow_alike, own) for own in by_pace.values()])
    )
    library.release()
    tables = [table for table in tables if table is not None]
    return reduce(dict.__or__, grown), (
        reduce(DataFrame.union, tables) if tables else None
    )


def _grow_stages(
    spark: SparkSession,
    passes: "_Passes",
    sizes: Mapping[int, int],
    parcel_numbers: Iterator[int],
) -> tuple[dict[TreeGroupKey, Trees | FiledTrees], DataFrame | None]:
    banks = {name: bank for name, (bank, _) in passes.settings.items()}
    grown, due, table, files = (
        {name: [] for name in banks},
        list(banks),
        None,
        TreeWriter(spark),
    )
    for stage in count(1):
        roots = {
            name: splitting.init_roots(banks[name], stage, sizes[name[0]])
            for name in due
        }
        tops, small = _grow_top_levels(passes, roots, sizes)
        small = {
            n: subtrees.assign_subtree_batches(
                banks[n], nodes, sizes[n[0]], parcel_numbers
            )
            for n, nodes in small.items()
        }
        if small:
            rows = passes.run(
                _rows_by_parcel,
                {name: (nodes, tops[name]) for name, nodes in small.items()},
            )
            finished = subtrees.grow_subtree_batches(rows, small, passes.settings)
            if subtrees.is_deep_forest(banks[due[0]]):
                table = subtrees.build_subtree_table(spark, finished)
            else:
                small = subtrees.collect_subtrees(finished)
        trees = {
            name: concat_nodes(own, small.get(name, own[:0]))
            for name, own in tops.items()
        }

        reviewed = {name: (trees[name],) for name in due if banks[name].rule.reviews}
        reviews, due = (
            collect_by_key(passes.run(_errors, reviewed), _merge_errors)
            if reviewed
            else {}
        ), []
        for name, nodes in trees.items():
            own, _ = Trees.of_nodes(nodes)
            own.say[:], carry_on = banks[name].rule.judge(
                banks[name], reviews.get(name), stage
            )
            grown[name] = _append_stage(banks[name], grown[name], own)
            if carry_on and stage < banks[name].stages:
                due.append(name)
        boosted = [
            name
            for name, stages in grown.items()
            if stages and not banks[name].rule.bagged
        ]
        if sum(
            len(own.left) for name in boosted for own in grown[name]
        ) > HELD_NODES or (files.written and not due):
            for name in boosted:
                files.append(name, Trees.join(grown[name]))
                grown[name] = []
        if not due:
            return (
                files.written or {name: Trees.join(grown.pop(name)) for name in banks},
                table,
            )
        passes.apply({name: (trees[name], reviews.get(name)) for name in due})


def _append_stage(bank: Bank, stages: list[Trees], newest: Trees) -> list[Trees]:
    """Stages are joined as they come, since joining them all in the end would hold every tree twice."""
    if not subtrees.is_deep_forest(bank):
        newest = newest._replace(subtree=np.zeros(len(newest.subtree), np.int8))
    return (
        [*stages, newest]
        if len(stages) < JOIN_EVERY
        else [Trees.join([*stages, newest])]
    )


def _grow_top_levels(
    passes: "_Passes", frontier: NodesByGroup, sizes: Mapping[int, int]
) -> tuple[NodesByGroup, NodesByGroup]:
    """One pass per level. Gives the nodes that are settled, and those that are better finished by a task."""
    closed, small = (
        {name: nodes[:0] for name, nodes in frontier.items()} for _ in range(2)
    )
    while frontier:
        requests = {
            name: (nodes, concat_nodes(closed[name], small[name]))
            for name, nodes in frontier.items()
        }
        splits, frontier = passes.split(passes.run(_histogram, requests), frontier), {}
        for name, (decided, children) in splits.items():
            bank, _ = passes.settings[name]
            goes_on = splitting.is_splittable(bank, children)
            moves = subtrees.should_offload(bank, children, sizes[name[0]])
            closed[name] = concat_nodes(closed[name], decided, children[~goes_on])
            small[name] = concat_nodes(small[name], children[goes_on & moves])
            if (goes_on & ~moves).any():
                frontier[name] = children[goes_on & ~moves]
    return closed, {name: nodes for name, nodes in small.items() if len(nodes)}


def _assign_block_rows(
    bank: Bank, baseline, bins, label, state, opened: np.ndarray, others: np.ndarray
) -> Seating:
    trees, places = Trees.of_nodes(concat_nodes(opened, others))
    node = np.where(places < len(opened), places, -1)[trees.descend(bins)]
    return splitting.assign_rows_to_nodes(bank, baseline, bins, label, state, node)


def _histogram(
    bank: Bank, baseline, bins, label, state, opened: np.ndarray, others: np.ndarray
) -> histograms.HistogramSums:
    counted = histograms.needs_counting(bank, opened)
    seating = _assign_block_rows(
        bank,
        baseline,
        bins,
        label,
        state,
        opened[counted],
        concat_nodes(opened[~counted], others),
    )
    return histograms.compute_block_sums(
        splitting.build_histogram(
            bank, splitting.candidates(bank, opened[counted]), seating
        )
    )


def _decide(
    settings: Mapping[TreeGroupKey, tuple],
    frontier: NodesByGroup,
    item: tuple[TreeGroupKey, histograms.HistogramSums],
) -> tuple:
    """The name, and then its splits with what the next level can subtract from."""
    name, merged = item
    (bank, baseline), nodes = settings[name], frontier[name]
    sums = histograms.complete(bank, nodes, merged)
    splits = splitting.split(
        bank, baseline, nodes, splitting.candidates(bank, nodes), sums
    )
    return name, (splits, histograms.derive_child_sums(bank, sums, splits[1]))


def _rows_by_parcel(
    bank: Bank, baseline, bins, label, state, opened: np.ndarray, others: np.ndarray
) -> list:
    return pack_rows(
        opened, _assign_block_rows(bank, baseline, bins, label, state, opened, others)
    )


def _outputs(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    trees, _ = Trees.of_nodes(nodes)
    return trees.value[trees.descend(bins)]


def _errors(bank: Bank, baseline, bins, label, state, nodes: np.ndarray) -> np.ndarray:
    """Per tree: the rows, their summed weight, their weighted absolute error and the largest error."""
    errors = np.abs(_outputs(nodes, bins) - label)
    rows = np.full(len(state), len(label))
    return np.stack(
        [rows, state.sum(axis=1), (state * errors).sum(axis=1), errors.max(axis=1)]
    )


def _merge_errors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vstack([left[:-1] + right[:-1], np.maximum(left[-1], right[-1])])


def _advance(
    bank: Bank,
    baseline,
    bins,
    label,
    state,
    nodes: np.ndarray,
    review: np.ndarray | None,
) -> np.ndarray:
    return bank.rule.advance(bank, state, label, _outputs(nodes, bins), review)


class _Passes:
    """The cached blocks, each with every bank's weights or residuals for its rows.

    Those advance once per stage and are checkpointed now and then. ``settings`` has each bank and its label's mean.
    """

    def __init__(
        self,
        blocks: RDD,
        settings: Mapping[TreeGroupKey, tuple[Bank, float]],
        library: TaskLibrary,
    ):
        def start(block):
            part, (bins, labels, draws) = block
            return (
                bins,
                labels,
                {
                    name: b.rule.start(b, draws)
                    for name, (b, _) in settings.items()
                    if name[0] == part
                },
            )

        self.settings = settings
        self._library = library
        self._stages = 0
        self._level_above = []
        self._cached = [blocks.map(start).persist(StorageLevel.MEMORY_AND_DISK)]

    def run(self, task: Callable, requests: Mapping[TreeGroupKey, tuple]) -> RDD:
        """``(name, result)`` of ``task`` on every block, for each requested name with its arguments."""
        return self._cached[-1].flatMap(self._library.call(task.__name__, requests))

    def split(self, sums: RDD, frontier: NodesByGroup) -> dict[TreeGroupKey, tuple]:
        """Merge a level's histograms, and give its nodes with their splits and their children."""
        banks = {name: self.settings[name][0] for name in frontier}
        decide = partial(_decide, self.settings, frontier)
        subtracts = any(map(histograms.subtracts, banks.values()))
        if (
            not subtracts
            and sum(len(frontier[name]) * bank.cells for name, bank in banks.items())
            <= FETCHED_CELLS
        ):
            return {
                name: splits
                for name, (splits, _) in map(
                    decide, collect_by_key(sums, histograms.merge).items()
                )
            }

        above = self._level_above
        for level in above:
            sums = sums.union(
                level.filter(lambda item: item[0] in banks).mapValues(itemgetter(1))
            )
        merged = reduce_by_key(sums, histograms.merge, sums.getNumPartitions())
        decided = merged.map(self._library.call("decide", frontier))
        self._level_above = (
            [decided.persist(StorageLevel.MEMORY_AND_DISK)] if subtracts else []
        )
        splits = decided.mapValues(itemgetter(0)).collectAsMap()
        _unpersist(above)
        return splits

    def apply(self, finished: Mapping[TreeGroupKey, tuple]) -> None:
        """Let later passes see a stage's trees. Banks that are not among them are done."""
        _unpersist(self._cached[:-1])
        advance = self._library.call(_advance.__name__, finished)
        # Without the union, each RDD would keep its parent's function, and so all earlier stages, past any checkpoint.
        current = self._cached[-1].context.union(self._cached[-1:])
        advanced = current.map(lambda block: (*block[:2], dict(advance(block))))
        self._cached = [
            self._cached[-1],
            advanced.persist(StorageLevel.MEMORY_AND_DISK),
        ]
        self._stages += 1
        if self._stages % CHECKPOINT_EVERY == 0:
            advanced.checkpoint()

    def release(self) -> None:
        _unpersist([*self._cached, *self._level_above])


def _unpersist(cached: Iterable[RDD]) -> None:
    for blocks in cached:
        blocks.unpersist()


def _on_block(
    banks: Mapping[TreeGroupKey, tuple],
    task: Callable,
    requests: Mapping[TreeGroupKey, tuple],
    block: tuple,
) -> Iterator:
    bins, labels, states = block
    for name in states.keys() & requests.keys():
        bank, baseline = banks[name]
        yield name, task(
            bank, baseline, bins, labels[bank.label], states[name], *requests[name]
        )
