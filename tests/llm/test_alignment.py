import hashlib
import json
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cohortflow.llm import jobs, presets
from cohortflow.llm.alignment import align_documents, count_links, broadcast_aligner
from cohortflow.llm.token_intervals import Aligner, coalesce
from cohortflow.llm.vocabularies import read_byte_pieces, resolve_tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.samples import Doc, edge_case_docs, make_documents_df

TOKENIZER_PATHS = resolve_tokenizer_path(
    presets.PACKING_TOKENIZER
), resolve_tokenizer_path(presets.SCORED_PIECES)
EDGE_CASE_TEXTS = [
    "a  b \n c\t d ",
    " x",
    "it's <s> <0x41> <|endoftext|>",
    "日本語。 😀ꙮ\x00",
    "f();\r\n});\r\n",
    "a\xa0 b　 c",
]


@pytest.fixture(scope="module")
def aligner(spark):
    return broadcast_aligner(spark, *TOKENIZER_PATHS)


def overlapping_token_pairs(ends_a, ends_b):
    """Return the index pairs of tokens whose byte ranges overlap."""
    byte_to_token = (
        np.repeat(range(len(ends)), np.diff(ends, prepend=0).astype(int)).tolist()
        for ends in (ends_a, ends_b)
    )
    return sorted(set(zip(*byte_to_token, strict=True)))


def reference_alignments(texts):
    """Tokenize full texts with both libraries and compute the expected alignments and metrics by brute force."""
    model = SentencePieceProcessor(model_file=str(TOKENIZER_PATHS[1]))
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    bytes_a = read_byte_pieces(resolve_tokenizer_path(presets.ENGLISH_PIECES))
    bytes_b = [
        bytes.fromhex(p[3:5]) if model.is_byte(n) else p.replace("▁", " ").encode()
        for n, p in pieces
    ]
    rows = []
    for text, (*ids_a, _) in zip(
        texts,
        token_ids([f" {text or ''}" for text in texts], TOKENIZER_PATHS[0].name, 0),
    ):
        ids_b = model.encode(text or "")
        token_bytes = [bytes_a[n] for n in ids_a], [bytes_b[n] for n in ids_b]
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            ids_a, ids_b, token_bytes = [], [], ([], [])
        ends = [list(accumulate(map(len, side))) for side in token_bytes]
        boundaries, groups = sorted(set(ends[0]) & set(ends[1])), defaultdict(
            lambda: ([], [])
        )
        for side, ids in enumerate((ids_a, ids_b)):
            for group, token_id in zip(np.searchsorted(boundaries, ends[side]), ids):
                groups[group][side].append(str(token_id))
        serialized = ";".join(
            "|".join(map(",".join, group)) for group in groups.values()
        )
        rows.append(
            {
                "a": ids_a,
                "b": ids_b,
                "cuts": boundaries,
                "links": overlapping_token_pairs(*ends),
                "groups": serialized,
            }
        )
    counts = Counter(
        (row["a"][i], row["b"][j]) for row in rows for i, j in row["links"]
    )
    max_counts = Counter()
    for (_, ids_b), count in counts.items():
        max_counts[ids_b] = max(max_counts[ids_b], count)
    for row in rows:
        link_counts = [
            (counts[row["a"][i], row["b"][j]], max_counts[row["b"][j]])
            for i, j in row["links"]
        ]
        sizes = (len(row[name]) for name in ("a", "b", "cuts", "links"))
        row["figures"] = (
            *sizes,
            sum(count == max_count for count, max_count in link_counts),
            sum(count for count, _ in link_counts),
        )
    return rows


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_coalesce_finds_shared_boundaries_and_all_overlaps(boundaries_a, boundaries_b):
    a, b = (
        np.array(sorted({0, 30, *boundaries}))
        for boundaries in (boundaries_a, boundaries_b)
    )
    groups, links = coalesce(a, b)
    assert (
        a[groups[0]].tolist()
        == b[groups[1]].tolist()
        == sorted({0, 30, *(boundaries_a & boundaries_b)})
    )
    spans = [list(enumerate(pairwise(side))) for side in (a, b)]
    assert links.T.tolist() == [
        [i, j] for i, x in spans[0] for j, y in spans[1] if x[0] < y[1] and y[0] < x[1]
    ]


def test_per_word_and_full_text_alignment_match_reference():
    config = json.loads(TOKENIZER_PATHS[0].read_text())
    fallback_config = config | {
        "normalizer": {
            "type": "Replace",
            "pattern": {"String": "never"},
            "content": "met",
        }
    }
    rng = np.random.default_rng(0)
    alphabet = list("ab  \n\r\t.,'s1é▁\xa0日")
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(alphabet, 12)) for _ in range(2000)),
    ]
    expected = [row["groups"] for row in reference_alignments(texts)]
    for tokenizer_config, by_word in ((config, True), (fallback_config, False)):
        aligner = Aligner(json.dumps(tokenizer_config), TOKENIZER_PATHS[1].read_bytes())
        assert (
            aligner.by_word == by_word
            and aligner(pa.array(texts)).written(aligner.labels).to_pylist() == expected
        )


def test_alignment_job_matches_reference(spark, data_dir, corpus):
    expected = [
        (
            doc_id,
            *row["figures"],
            row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest(),
        )
        for doc_id, row in zip(
            corpus.doc_id, reference_alignments(corpus.text.tolist())
        )
    ]
    assert (
        sorted(map(tuple, jobs.align_tokenizers(spark, data_dir).collect())) == expected
    )


def test_token_positions_match_reference(spark, aligner):
    docs = make_documents_df(
        spark,
        [
            Doc(*fields)
            for fields in enumerate([*EDGE_CASE_TEXTS, None, "▁", *EDGE_CASE_TEXTS])
        ],
    )
    actual = (
        align_documents(docs, aligner, count_links(docs, aligner), positions=True)
        .sort("doc_id")
        .collect()
    )
    for row, expected in zip(
        actual,
        reference_alignments([*EDGE_CASE_TEXTS, None, "▁", *EDGE_CASE_TEXTS]),
        strict=True,
    ):
        assert (row.a_ids, row.b_ids, row.group_ends) == (
            expected["a"],
            expected["b"],
            expected["cuts"],
        )
        assert list(zip(row.link_a, row.link_b)) == expected["links"]


@pytest.mark.parametrize("broadcast_pairs", [10**6, 300, 0])
def test_edge_cases_match_reference_for_any_broadcast_limit(
    odd_docs, aligner, broadcast_pairs
):
    reference = reference_alignments([doc.text for doc in edge_case_docs()])
    expected = Counter(
        (doc.doc_id, *row["figures"], row["groups"])
        for doc, row in zip(edge_case_docs(), reference)
    )
    actual = align_documents(
        odd_docs,
        aligner,
        count_links(odd_docs, aligner),
        broadcast_pairs=broadcast_pairs,
    )
    assert Counter(map(tuple, actual.collect())) == expected
    assert {row[0] for row in expected if not row[1]} == {1, 2, -8}


def test_handles_empty_tables(spark, no_docs, aligner):
    empty_counts = count_links(no_docs, aligner)
    assert align_documents(no_docs, aligner, empty_counts).collect() == []
    unseen_row, null_row = align_documents(
        make_documents_df(spark, [Doc(1, "a b"), Doc(2, None)]), aligner, empty_counts
    ).collect()
    assert unseen_row[1:7] == (2, 2, 2, 2, 0, 0) and null_row[1:] == (
        0,
        0,
        0,
        0,
        0,
        0,
        "",
    )
