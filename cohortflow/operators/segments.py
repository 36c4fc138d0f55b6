"""Exact multi-index hashing for small-integer vectors, such as questionnaire answers (after Norouzi et al., 2012).

The coordinates are split into m segments. If the squared distance between two points is at most t, then by the
pigeonhole principle it is at most (t - s) // m within some segment s. Donors are therefore indexed by each segment's
value, a query probes all values within that radius of its own, and an equi-join finds every donor within t.

Segment length grows with the logarithm of the donor count, so the fraction of donors compared per query keeps falling.
A missing coordinate adds no distance, and therefore acts as a wildcard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, get, least, lit, size

from cohortflow.functions.hashing import mix64
from cohortflow.operators.matrices import group_indices_by_label, to_matrix

# Answers are similar enough that each coordinate of a segment reduces the candidate donors by only about this factor.
DIVISION_PER_COORDINATE = 3.5
MAX_LEVELS = 16
MAX_WIDTH = 63
MAX_MISSING = 2
MAX_PROBES = 20_000
# Probe budget shared by all query points of a search. Each probe is a shuffled row.
SHARED_PROBES = 10_000_000
CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Segments:
    """Segment layout for ``donors`` points of ``width`` coordinates, each from 0 to ``levels`` - 1 or missing."""

    width: int
    levels: int
    donors: int

    @property
    def columns(self) -> list[np.ndarray]:
        """The coordinate indices of each segment, longest segments first."""
        length = math.log(max(self.donors, 4), DIVISION_PER_COORDINATE)
        return np.array_split(np.arange(self.width), max(round(self.width / length), 1))

    @property
    def near(self) -> int:
        """The squared distance covered by changing at most one coordinate of each segment by one."""
        return 2 * len(self.columns) - 1

    @property
    def farthest(self) -> int:
        """The largest squared distance for which probing the index is still cheaper than scanning every donor."""
        num_segments = len(self.columns)
        length = len(self.columns[0])
        limit = min(self.donors / num_segments, MAX_PROBES)
        return (
            num_segments
            * next(
                radius for radius in count(2) if len(_steps(length, -1, radius)) > limit
            )
            - 1
        )

    def fits(self) -> Column:
        """Return whether a ``point`` is indexable: in-range integers, with at most ``MAX_MISSING`` nulls per segment."""
        on_grid = f"forall(point, x -> x IS NULL OR x = rint(x) AND x BETWEEN 0 AND {self.levels - 1})"
        null_checks = (
            f"size(array_compact(slice(point, {segment[0] + 1}, {len(segment)}))) >= {len(segment) - MAX_MISSING}"
            for segment in self.columns
        )
        return expr(" AND ".join([on_grid, *null_checks]))

    def affordable(self, max_sq_dist: Column, points: int) -> Column:
        """Return whether probing up to ``max_sq_dist`` fits the probe budget, split evenly over ``points`` queries."""
        num_segments = len(self.columns)
        length = len(self.columns[0])
        null_counts = range(min(MAX_MISSING, length) + 1)
        limit = self.farthest
        probe_counts = [
            [
                num_segments
                * len(_steps(length - nulls, -1, radius))
                * self.levels**nulls
                for nulls in null_counts
            ]
            for radius in range(limit // num_segments + 1)
        ]
        nulls = least(self.width - size(array_compact("point")), lit(null_counts[-1]))
        cost = get(
            get(
                lit(probe_counts),
                (least(max_sq_dist, lit(limit)) / num_segments).cast("int"),
            ),
            nulls,
        )
        return (max_sq_dist <= limit) & (cost <= SHARED_PROBES / max(points, 1))

    def codes(
        self, rows: DataFrame, min_sq_dist: int, max_sq_dist: Column
    ) -> DataFrame:
        """Explode each row into the hash codes that extend its search from ``min_sq_dist`` to ``max_sq_dist``.

        Adds ``code`` and ``planes``. From -1 to the segment count minus one, only the row's own values are hashed.
        """
        compact_df = rows.withColumn("point", col("point").cast("array<tinyint>"))

        def explode_codes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["point"])
                encoded = batch.drop_columns("within").append_column(
                    "planes", pa.array(list(self._planes(points)))
                )
                for row_indices, codes in self._codes(
                    points, min_sq_dist, batch["within"].to_numpy()
                ):
                    yield encoded.take(row_indices).append_column(
                        "code", pa.array(codes)
                    )

        schema = (
            f"{compact_df.schema.toNullable().toDDL()}, planes array<long>, code long"
        )
        # Force a sort-merge join: Spark estimates the output to be as small as the input and would broadcast it.
        return (
            compact_df.withColumn("within", max_sq_dist.cast("long"))
            .mapInArrow(explode_codes, schema)
            .hint("merge")
        )

    def mean_square(self, left: str, right: str) -> Column:
        """Compute the mean squared difference of two points' ``planes`` where both are non-null; null if no overlap.

        Uses (a - b)^2 = a^2 + b^2 - 2ab, since summing each term over all coordinates takes only a few bit counts.
        """

        def popcount_sql(left_plane, right_plane, weight):
            return (
                f"{weight} * bit_count({left}[{left_plane}] & {right}[{right_plane}])"
            )

        bits, square_bits = self._bits
        squares = [(1 + len(bits) + bit, 1 << bit) for bit in square_bits]
        terms = [
            popcount_sql(*planes, weight)
            for plane, weight in squares
            for planes in ((plane, 0), (0, plane))
        ]
        terms += [
            popcount_sql(1 + i, 1 + j, -2 << i + j) for i, j in product(bits, bits)
        ]
        return expr(f"try_divide({' + '.join(terms)}, {popcount_sql(0, 0, 1)})")

    @property
    def _bits(self) -> tuple[range, range]:
        return tuple(
            range(((self.levels - 1) ** power).bit_length()) for power in (1, 2)
        )

    def _planes(self, points: np.ndarray) -> np.ndarray:
        """Pack points into bit planes (longs with a bit per coordinate): non-null mask, value bits and square bits."""
        values, (bits, square_bits) = np.nan_to_num(points).astype(np.int64), self._bits
        planes = [
            ~np.isnan(points),
            *(values >> i & 1 for i in bits),
            *(values**2 >> i & 1 for i in square_bits),
        ]
        return np.stack(planes, axis=1) @ (1 << np.arange(self.width))

    def _codes(
        self, points: np.ndarray, min_sq_dist: int, max_sq_dist: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and linear hashes of the segment values to probe. A collision only adds a candidate pair."""
        factors = mix64(np.arange(self.width)).view(np.int64)
        num_segments = len(self.columns)
        for segment_id, columns in enumerate(self.columns):
            missing = np.isnan(points[:, columns])
            radii = (max_sq_dist - segment_id) // num_segments
            _, group_ids = np.unique(np.c_[missing, radii], axis=0, return_inverse=True)
            for _, rows in group_indices_by_label(group_ids):
                known_cols = columns[~missing[rows[0]]]
                null_cols = columns[missing[rows[0]]]
                offsets = _steps(
                    len(known_cols),
                    (min_sq_dist - segment_id) // num_segments,
                    radii[rows[0]],
                )
                fills = (
                    np.array(
                        list(product(range(self.levels), repeat=len(null_cols))), int
                    )
                    + 1
                )
                batch_size = max(
                    CELLS_PER_BATCH // max(len(offsets) * len(fills) * len(columns), 1),
                    1,
                )
                for batch_rows in np.split(
                    rows, range(batch_size, len(rows), batch_size)
                ):
                    values = (
                        points[np.ix_(batch_rows, known_cols)].astype(np.int64)[:, None]
                        + offsets
                    )
                    row, probe = np.nonzero(
                        ((values >= 0) & (values < self.levels)).all(axis=2)
                    )
                    codes = np.add.outer(
                        (values[row, probe] + 1) @ factors[known_cols],
                        fills @ factors[null_cols],
                    )
                    yield batch_rows[row].repeat(len(fills)), codes.ravel()


def _steps(length: int, min_sq_dist: int, max_sq_dist: int) -> np.ndarray:
    """Enumerate all integer vectors with a squared norm greater than ``min_sq_dist`` and at most ``max_sq_dist``."""
    max_delta = math.isqrt(max(max_sq_dist, 0))
    offsets = np.zeros((1, 0), np.int64)
    deltas = np.arange(-max_delta, max_delta + 1)
    for _ in range(length):
        offsets = np.c_[
            offsets.repeat(len(deltas), axis=0), np.tile(deltas, len(offsets))
        ]
        offsets = offsets[np.square(offsets).sum(axis=1) <= max_sq_dist]
    return offsets[np.square(offsets).sum(axis=1) > min_sq_dist]
