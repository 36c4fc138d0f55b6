import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortflow.llm import jobs, statements
from cohortflow.llm.collocations import PhraseCounts, count_phrases, rank_collocations
from cohortflow.llm.documents import read_documents
from cohortflow.llm.fm_index import (
    SEPARATOR_SYMBOL,
    LEFT,
    RIGHT,
    FmIndex,
    burrows_wheeler,
)
from cohortflow.runtime import create_small_df
from tests.llm.brute_force import lower_ascii, query_documents
from tests.llm.samples import Doc, edge_case_docs, make_documents_df


def reference_collocations(docs, min_count, top_k=2000, subsumption_percent=100):
    counts_by_language = defaultdict(Counter)
    rows = []
    for doc in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(doc.text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, 6):
                counts_by_language[doc.lang or "und"].update(
                    zip(*(words[start:] for start in range(size)))
                )
    for language, freq in sorted(counts_by_language.items()):
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subphrase_pairs = (
            (p, p[i : i + k])
            for p in candidates
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
        )
        subsumed = {
            shorter
            for longer, shorter in subphrase_pairs
            if 100 * freq[longer] >= subsumption_percent * freq[shorter]
        }
        scored = []
        for p in set(candidates) - subsumed:
            score, k = min(
                (1000 * freq[p] * total_words // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(language, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return rows


def collect_sorted(ranked):
    return sorted(row[:8] for row in ranked.collect())


@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=4),
)
def test_fm_index_extension_counts_all_phrases_in_any_direction(symbols, directions):
    text = [1, 2, 3, *symbols, SEPARATOR_SYMBOL]
    index = FmIndex(burrows_wheeler(np.array(text, np.int32)))
    phrases = index.words()
    for direction in directions:
        phrases = index.extend(phrases, direction, index.words())
    ngrams = zip(*(text[start:] for start in range(len(directions) + 1)))
    expected = Counter(ngram for ngram in ngrams if SEPARATOR_SYMBOL not in ngram)
    assert sorted(zip(map(tuple, phrases.words.T.tolist()), phrases.count)) == sorted(
        expected.items()
    )


def test_collocation_job_matches_reference(spark, data_dir, corpus):
    expected = reference_collocations(corpus.itertuples(), 100)
    actual = sorted(map(tuple, jobs.mine_collocations(spark, data_dir).collect()))
    assert expected and [row[:8] for row in actual] == expected
    assert actual == sorted(query_documents(statements.RANKED_COLLOCATIONS_SQL, corpus))


@pytest.mark.parametrize("filter_cells, percent", [(1 << 20, 100), (8, 70)])
def test_small_shards_and_saturated_filters_do_not_affect_results(
    spark, data_dir, corpus, filter_cells, percent
):
    docs = read_documents(spark, data_dir).repartition(4)
    counts = count_phrases(docs, 4, shard_bytes=50_000, filter_cells=filter_cells)
    expected = reference_collocations(corpus.itertuples(), 4, 1500, percent)
    assert collect_sorted(rank_collocations(counts, 1500, percent / 100)) == expected
    assert {len(row[2].split()) for row in expected} == {2, 3, 4, 5} and max(
        row[1] for row in expected
    ) == 1500


def test_excludes_phrases_subsumed_by_longer_phrases(spark):
    docs = make_documents_df(
        spark, [Doc(1, "New York\tCity. new  york city! New York, city; la la la")]
    )
    actual = rank_collocations(count_phrases(docs, 2)).collect()
    assert sorted(
        (row.phrase, row.a, row.left_word, row.right_word) for row in actual
    ) == [
        ("la la", 2, None, None),
        ("new york", 3, None, "city"),
        ("new york city", 2, None, None),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 1
    left_count = 10**13 + 2
    right_count = 10**14
    total_words = 10**15
    rows = [
        ("en", "a b", phrase_count, 2),
        ("en", "a", left_count, 1),
        ("en", "b", right_count, 1),
    ]
    phrases = create_small_df(
        spark, rows, "lang string, phrase string, count long, words int"
    )
    [actual] = rank_collocations(
        PhraseCounts(
            phrases,
            create_small_df(spark, [("en", total_words)], "lang string, n long"),
        )
    ).collect()
    assert (
        actual.score
        == 1000 * phrase_count * total_words // (left_count * right_count)
        == 9999
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted(
        rank_collocations(count_phrases(odd_docs, 1), 300)
    ) == reference_collocations(edge_case_docs(), 1, 300)
    assert rank_collocations(count_phrases(no_docs)).collect() == []
