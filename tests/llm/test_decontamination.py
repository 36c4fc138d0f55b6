import hashlib
from collections import Counter
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import jobs
from cohortflow.llm.decontamination import (
    BenchmarkBlock,
    find_contamination,
    remove_contaminated,
)
from cohortflow.runtime import create_small_df
from tests.llm.brute_force import overlaps
from tests.llm.samples import edge_case_docs, prose
from tests.support import to_pandas


def texts_strategy(alphabet: str):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=25).map(" ".join),
        min_size=1,
        max_size=5,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(texts_strategy("aabbcx"), texts_strategy("aabbcy"), st.integers(1, 6))
def test_suffix_array_finds_all_ngram_overlaps_and_longest_match(
    texts, items, window_size
):
    indexed_items = [(str(index), item) for index, item in enumerate(items)]
    actual = BenchmarkBlock(indexed_items, window_size).search(pa.array(texts))
    counts = zip(
        actual["n_words"],
        map(len, actual["hit_words"]),
        map(sorted, actual["item_ids"]),
    )
    assert list(counts) == overlaps(texts, indexed_items, window_size)
    for text, longest in zip(texts, actual["longest"]):
        matches = [
            (
                SequenceMatcher(None, text.split(), item.split()).find_longest_match(),
                item_id,
            )
            for item_id, item in indexed_items
        ]
        neg_size, *location = min(
            (-match.size, match.a, item_id, match.b) for match, item_id in matches
        )
        assert list(longest.values()) == ([-neg_size, *location] if neg_size else [0])


def test_benchmark_overlap_job_matches_reference(spark, data_dir, corpus):
    actual = to_pandas(jobs.find_benchmark_overlap(spark, data_dir)).sort_values(
        "doc_id"
    )
    expected = overlaps(
        corpus.text, pd.read_parquet(f"{data_dir}/benchmark.parquet").to_numpy(), 10
    )
    assert actual[
        ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    ].to_numpy().tolist() == [
        [
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        ]
        for n_words, n_matched, ids in expected
    ]
    assert actual.contaminated.any()


def test_handles_edge_cases_with_multi_block_benchmark(spark, odd_docs, no_docs):
    shared_words = prose(0, 80).split()
    items = [
        (10, " ".join(shared_words[5:25]).upper()),
        (4, prose(50, 600)),
        (9, ", ".join(shared_words[20:45])),
        (9, ", ".join(shared_words[20:45])),
        (3, prose(2, 12)),
        (5, "日本語。"),
        (6, None),
        (7, "..."),
    ]
    benchmark = create_small_df(spark, items, "item_id long, text string").coalesce(1)
    actual = find_contamination(odd_docs, benchmark, block_bytes=1000).collect()
    docs = list(dict.fromkeys(edge_case_docs()))
    expected = zip(docs, overlaps([doc.text for doc in docs], items, 10))
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in actual
    ) == Counter(
        (doc.doc_id, n_words, n_matched, *ids)
        for doc, (n_words, n_matched, ids) in expected
    )
    longest = {row.doc_id: row[-4:] for row in actual}
    assert (longest[5], longest[2**40], longest[1]) == (
        (25, 20, "9", 0),
        (600, 24_000, "4", 0),
        (0, None, None, None),
    )

    clean_rows = [
        row for row in odd_docs.collect() if not overlaps([row.text], items, 10)[0][1]
    ]
    assert Counter(remove_contaminated(odd_docs, benchmark).collect()) == Counter(
        clean_rows
    )
    assert remove_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        edge_case_docs()
    )
    assert remove_contaminated(
        odd_docs, benchmark.selectExpr("bigint(NULL) AS item_id", "text")
    ).count() == len(clean_rows)
    assert find_contamination(no_docs, benchmark).collect() == []
