import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow import study
from cohortflow.plans import get_all_jobs
from cohortflow.runtime import build_session
from tests.support import make_series_table, to_pandas

JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+ExitOnOutOfMemoryError -XX:ReservedCodeCacheSize=512m"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
NON_NULL_COLUMNS = {
    "id",
    "age",
    "sex",
    "step",
    "time_of_day",
    "weekday",
    "quarter",
    "relative_date_pciat",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
    }
    session = build_session("cohortflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def result(spark, data_dir):
    """Return a function that runs a job on the test tables and caches its result."""
    return cache(
        lambda name, **settings: to_pandas(
            get_all_jobs()[name](spark, data_dir, **settings)
        )
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the smallest dataset with extra nulls, duplicates and synthetic series covering gap boundary cases."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(1)
    for name in study.SCHEMAS:
        table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        if "id" in table.column_names:
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
            null_masks = {
                c: rng.random(len(table)) < (0 if c in NON_NULL_COLUMNS else 0.03)
                for c in table.column_names
            }
            table = pa.table(
                {
                    c: table[c].take(pa.array(np.arange(len(table)), mask=mask))
                    for c, mask in null_masks.items()
                }
            )
            table = pa.concat_tables([table, table.slice(0, 5)])
        if name == "actigraphy":
            table = pa.concat_tables(
                [
                    table,
                    *(
                        _make_series_with_gaps(rng, index).cast(table.schema)
                        for index in range(12)
                    ),
                ]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_series_with_gaps(
    rng: np.random.Generator, participant_index: int
) -> pa.Table:
    """Generate about three days of data around the Unix epoch, with roughly 150 observed bouts per day.

    Each gap spans 1 to 9 bouts that have null movement values or no samples.
    """
    bouts, bucket = [], -300 - participant_index
    while bucket < 580:
        for _ in range(rng.integers(1, 10)):
            bouts.append((bucket, int(rng.choice([0, 0, 0, 29, 30])), None, 5.0))
            bucket += 1
        for _ in range(rng.integers(1, 10) if bucket < 580 else 0):
            bouts.append((bucket, 1, float(rng.choice([0.0, 0.125, 0.25])), 5.0))
            bucket += 1
    return make_series_table(f"00000e{participant_index:02d}", bouts)
