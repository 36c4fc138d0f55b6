import os

import pandas as pd
import pytest

from tests.llm.samples import edge_case_docs, make_documents_df


@pytest.fixture(scope="session")
def corpus(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with extra columns whose names collide with the operators' internal columns."""
    colliding_names = """document row path word group point ids start length rank task findings removed fingerprint
        Score n_tokens n_words candidates column_0 text_hash a.b"""
    return make_documents_df(spark, edge_case_docs()).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in colliding_names.split())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
