"""Splits, folds, sampling and oversampling. All randomness comes from hashing a unique key, so it is reproducible."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from cohortflow.functions.columns import quote, to_double_array, with_sql
from cohortflow.functions.hashing import seeded_hash, seeded_uniform
from cohortflow.operators.matrices import group_id_column
from cohortflow.operators.neighbours import NeighbourSearch
from cohortflow.operators.relational import position, with_group_size
from cohortflow.operators.running import with_running_aggregates
from cohortflow.operators.stages import group_lookup_sql
from cohortflow.runtime import checkpoint

# Each stratum is divided into 2 ** RANK_BITS hash ranges, which are sorted independently.
RANK_BITS = 14


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _validate_test_fraction(test_fraction: float) -> None:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )


def random_split(key: str, test_fraction: float, seed: int) -> Column:
    """Assign ``test`` with probability ``test_fraction``, else ``train``. Needs no shuffle; sizes are approximate."""
    _validate_test_fraction(test_fraction)
    return _split_label(seeded_uniform(f"split {seed}", key) < test_fraction)


def random_fold(key: str, num_folds: int, seed: int) -> Column:
    """Assign a 0-based fold uniformly at random. Needs no shuffle; sizes are approximate."""
    return pmod(seeded_hash(f"fold {seed}", key), lit(num_folds)).cast("int")


def with_random_rank(
    df: DataFrame, key: str, strata: Sequence[str], seed: int | str, output_col: str
) -> DataFrame:
    """Add a 0-based random rank within each stratum, without sorting a whole stratum in one task."""
    row_hash = seeded_hash(seed, key)
    stratum = struct(lit(0).alias("_any"), *map(quote, strata))
    hashed = df.withColumns(
        {
            "_stratum": stratum,
            "_draw": row_hash,
            "_range": shiftright(row_hash, 64 - RANK_BITS),
        }
    )
    partition_by = ["_stratum"] if strata else []
    ranked = with_running_aggregates(
        hashed,
        partition_by,
        "_range",
        ["_draw", quote(key)],
        earlier={output_col: ("sum", lit(1))},
        small_chunks=True,
    )
    return ranked.drop("_stratum", "_draw", "_range")


def stratified_split(
    df: DataFrame, key: str, strata: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add a ``split`` column that assigns ``test_fraction`` of each stratum to test, rounded to the nearest row."""
    _validate_test_fraction(test_fraction)
    rank = col("_rank")
    is_test = floor((rank + 1) * test_fraction + 0.5) > floor(
        rank * test_fraction + 0.5
    )
    return (
        with_random_rank(df, key, strata, f"split {seed}", "_rank")
        .withColumn("split", _split_label(is_test))
        .drop("_rank")
    )


def stratified_folds(
    df: DataFrame, key: str, strata: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Add a ``fold`` column, assigned round-robin so that fold sizes within each stratum differ by at most one."""
    first_fold = pmod(seeded_hash(f"first fold {seed}", *strata), lit(num_folds))
    ranked = with_random_rank(df, key, strata, f"fold {seed}", "fold")
    return ranked.withColumn(
        "fold", ((col("fold") + first_fold) % num_folds).cast("int")
    )


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly (all rows if there are fewer), adding their ``position`` in the sample."""
    order_by = [seeded_hash(f"draw {seed}", key), quote(key)]
    return (
        df.orderBy(*order_by)
        .limit(size)
        .select(position(*order_by).alias("position"), "*")
    )


def replicate_rows(df: DataFrame, condition: Column, copies: int) -> DataFrame:
    """Add ``copies`` duplicates of each row that matches the condition. Original rows have ``copy_no`` 0."""
    return df.withColumn(
        "copy_no", explode(sequence(lit(0), when(condition, copies).otherwise(0)))
    )


def synthetic_rows(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    label: str,
    *,
    seed: int,
    factors: Mapping[int, int] | None = None,
    sizes: Mapping[int, int] | None = None,
    by: str | None = None,
    search: NeighbourSearch = NeighbourSearch(5),
) -> DataFrame:
    """Oversample classes by integer ``factors``, or up to target ``sizes``, using SMOTE (Chawla et al., 2002).

    Each synthetic row copies an original row and interpolates its ``columns``, which must have no missing values,
    a random fraction ``gap`` towards ``neighbour_id``, one of its nearest neighbours in the same class. Original
    rows have ``copy_no`` 0. With ``by``, each group is oversampled independently. ``df`` is read several times.
    """
    if (factors is None) == (sizes is None):
        raise ValueError("Give either growth factors or class sizes.")
    classes = list(factors or sizes)
    source_rows = _with_copy_counts(
        df.where(col(label).isin(classes)), key, label, by, factors, sizes, seed
    )
    partition_id = group_id_column(by) * len(classes) + expr(
        group_lookup_sql(label, {value: n for n, value in enumerate(classes)})
    )
    points = source_rows.withColumns(
        {"part": partition_id, "key": col(key), "point": to_double_array(columns)}
    )
    search_with_self = replace(search, count=search.count + 1)
    with_neighbours = search_with_self.attach(
        points.where("_copies > 0"), points.withColumn("payload", col("point"))
    )

    other_neighbours = F.slice(
        F.filter("neighbours", lambda neighbour: neighbour["key"] != col("key")),
        1,
        search.count,
    )
    candidates = when(F.size(other_neighbours) > 0, other_neighbours).otherwise(
        col("neighbours")
    )
    copies = with_neighbours.withColumn("_pool", candidates).withColumn(
        "copy_no", expr("explode(sequence(1, int(_copies)))")
    )
    neighbour_idx = pmod(
        seeded_hash(f"neighbour {seed}", key, "copy_no"), F.size("_pool")
    )
    sampled = copies.withColumns(
        {
            "_other": col("_pool")[neighbour_idx],
            "gap": seeded_uniform(f"gap {seed}", key, "copy_no"),
        }
    )
    interpolation_exprs = {
        name: f"point[{n}] + gap * (_other.payload[{n}] - point[{n}])"
        for n, name in enumerate(columns)
    }
    original = with_sql(
        df, {name: f"double({quote(name)})" for name in columns} | {"copy_no": "0"}
    )
    synthetic = with_sql(sampled, interpolation_exprs).selectExpr(
        *map(quote, original.columns), "_other.key AS neighbour_id", "gap"
    )
    return original.unionByName(synthetic, allowMissingColumns=True)


def _with_copy_counts(
    source_rows: DataFrame,
    key: str,
    label: str,
    by: str | None,
    factors: Mapping | None,
    sizes: Mapping | None,
    seed: int,
) -> DataFrame:
    """Add ``_copies``, the synthetic row count per source row. With ``sizes``, any remainder is assigned at random."""
    if factors is not None:
        return source_rows.withColumn(
            "_copies", expr(group_lookup_sql(label, factors)) - 1
        )
    strata = [label, *([by] if by else [])]
    ranked = with_random_rank(
        with_group_size(source_rows, strata, "_size"),
        key,
        strata,
        f"parents {seed}",
        "_rank",
    )
    return checkpoint(
        ranked.withColumn(
            "_copies", expr(f"({group_lookup_sql(label, sizes)} - 1 - _rank) div _size")
        )
    )
