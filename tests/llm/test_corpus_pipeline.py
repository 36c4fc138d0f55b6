import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from cohortflow.llm import presets
from cohortflow.llm.documents import read_documents
from cohortflow.llm.secret_scan import REDACTION
from cohortflow.runtime import get_checkpoint_dir, checkpoint_to_parquet
from tests.llm.brute_force import token_ids
from tests.llm.samples import Doc, prose, make_documents_df
from tests.support import to_pandas


def test_pipeline_applies_all_stages(spark, tmp_path):
    long_text = prose(1, 3000)
    # The key below is a fake test credential.
    secret_template = prose(3, 40) + ' token = "{}" ' + prose(4, 40)
    texts = [
        long_text,
        "12 34",
        long_text.upper(),
        long_text + " more",
        f"{prose(2, 30)} {prose(9, 15)}",
        secret_template.format("9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"),
        prose(5, 100),
    ]
    make_documents_df(
        spark, [Doc(*fields) for fields in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    pd.DataFrame({"item_id": [1], "text": [prose(9, 15)]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    existing_entries = set(
        os.listdir(checkpoint_dir := get_checkpoint_dir(spark).removeprefix("file:"))
    )
    chunks = to_pandas(corpus_pipeline.run(spark, str(tmp_path))).sort_values("piece")
    assert [
        name.split("-")[0]
        for name in set(os.listdir(checkpoint_dir)) - existing_entries
    ] == ["best_fit_packing"]
    packed = {
        doc_id: np.frombuffer(b"".join(group.ids), "<u4").tolist()
        for doc_id, group in chunks.groupby("doc_id")
    }
    expected = token_ids(
        [long_text, secret_template.format(REDACTION), texts[6]],
        presets.PACKING_TOKENIZER,
        2,
    )
    assert packed == dict(zip([0, 5, 6], expected))


def test_language_id_fills_missing_labels_and_drops_unwanted_languages(
    spark, small_dir
):
    labelled = read_documents(spark, small_dir).selectExpr("*", "lang AS truth")
    docs = labelled.withColumn("lang", when(col("doc_id") % 3 > 0, col("lang")))
    filtered = to_pandas(
        corpus_pipeline.language_id(spark, docs, small_dir, ["en", "de"])
    )
    assert (
        set(filtered.truth) == {"en", "de"}
        and filtered.lang.equals(filtered.truth)
        and (filtered.doc_id % 3 == 0).any()
    )
    assert (
        len(filtered)
        == labelled.where("truth IN ('en', 'de')").count()
        < labelled.count()
    )


@pytest.mark.parametrize(
    ("table", "survivors"),
    [("odd_docs", [-8, 4, 6, 7, 7, 9, 2**40, None]), ("no_docs", [])],
)
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, small_dir, request, table, survivors
):
    docs = request.getfixturevalue(table)
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_to_parquet(stage(spark, docs, small_dir), name)
    assert [
        row.doc_id
        for row in docs.where("piece = 0").sort(docs.doc_id.asc_nulls_last()).collect()
    ] == survivors
