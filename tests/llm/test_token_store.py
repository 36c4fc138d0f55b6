import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import jobs, presets
from cohortflow.llm.documents import read_documents
from cohortflow.llm.encoding import DocumentEncoder, preserves_word_boundaries
from cohortflow.llm.token_store import read_token_store, write_token_store
from cohortflow.llm.vocabularies import resolve_tokenizer_path
from cohortflow.llm.words import WordCache
from tests.llm.brute_force import token_ids
from tests.llm.samples import edge_case_docs
from tests.support import to_pandas

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0  　̸́.,'<=!aZé1Σ日😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [presets.STORE_TOKENIZER, presets.PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = np.random.default_rng(0)
    tokenizer_json = resolve_tokenizer_path(name).read_text()
    texts = [
        "".join(FRAGMENTS[n] for n in rng.integers(0, len(FRAGMENTS), i % 25))
        for i in range(6000)
    ]
    encoder = DocumentEncoder(tokenizer_json, 7)
    assert preserves_word_boundaries(json.loads(tokenizer_json))
    for batch in (texts[:3000], texts[3000:]):
        ids, offsets = encoder(pa.array(batch))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == token_ids(batch, name, 7)


def test_unrecognised_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(
        resolve_tokenizer_path(presets.PACKING_TOKENIZER).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    ids, _ = DocumentEncoder(json.dumps(tokenizer_config), 7)(
        pa.array(["One, two.\nThree", ""])
    )
    assert ids.tolist() == sum(
        token_ids(["One, two.\nThree", ""], str(tmp_path / "spaced.json"), 7), []
    )


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.lists(st.binary(max_size=3))), st.integers(0, 200))
def test_word_cache_results_are_independent_of_capacity(batches, capacity):
    cache = WordCache(
        lambda words: pa.array([word.hex() for word in words.to_pylist()]),
        pa.string(),
        capacity,
    )
    for words in batches:
        values, indices = cache(pa.array(words, pa.binary()))
        assert values.take(indices).to_pylist() == [word.hex() for word in words]


def test_job_round_trips_token_ids(spark, data_dir, corpus):
    actual = to_pandas(jobs.store_token_ids(spark, data_dir)).sort_values("doc_id")
    expected = token_ids(corpus.text, presets.STORE_TOKENIZER, 1)
    assert actual.ids_crc32.tolist() == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected
    ]
    assert actual.n_tokens.tolist() == list(map(len, expected))
    assert (
        actual.start.tolist() == (actual.n_tokens.cumsum() - actual.n_tokens).tolist()
    )


def test_shards_are_zstd_frames_in_id_order_and_dictionary_is_validated(
    spark, data_dir, corpus, tmp_path
):
    tokenizer_path = resolve_tokenizer_path(presets.STORE_TOKENIZER)
    store_uri = write_token_store(
        read_documents(spark, data_dir),
        f"{tmp_path}/a store",
        tokenizer_path,
        1,
        shards=3,
    )
    store_dir = Path(store_uri.removeprefix("file:"))
    expected = token_ids(corpus.text, presets.STORE_TOKENIZER, 1)
    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted((store_dir / "shards").iterdir())
    )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((store_dir / "dictionary").read_bytes())
    )
    stored_ids = np.frombuffer(
        decompressor.stream_reader(shard_bytes, read_across_frames=True).read(), "<u2"
    )
    assert np.array_equal(stored_ids, np.concatenate(expected))
    assert len(shard_bytes) < 0.9 * sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for ids in expected
    )

    # Simulate a partial shard left behind by a failed task attempt.
    (store_dir / "shards" / "0000000-lost.zst").write_bytes(b"half a frame")
    filtered_rows = read_token_store(
        spark, store_uri, "doc_id IN (3, 4, 9, 700)"
    ).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in filtered_rows
    } == {doc_id: expected[doc_id] for doc_id in (3, 4, 9, 700)}
    (store_dir / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, store_uri)


def test_handles_edge_cases_and_token_ids_beyond_16_bits(
    spark, odd_docs, no_docs, tmp_path
):
    tokenizer_path = resolve_tokenizer_path(presets.STORE_TOKENIZER)
    docs = edge_case_docs()
    store_uri = write_token_store(odd_docs, str(tmp_path), tokenizer_path, 70_000)
    rows = read_token_store(spark, store_uri).sort("start").collect()
    encoded = token_ids([doc.text for doc in docs], presets.STORE_TOKENIZER, 70_000)
    expected = {
        (doc.doc_id, np.array(ids, "<u4").tobytes()) for doc, ids in zip(docs, encoded)
    }
    assert [row.doc_id for row in rows] == [
        *sorted(doc.doc_id for doc in docs if doc.doc_id),
        None,
    ]
    assert {(row.doc_id, row.ids) for row in rows} == expected
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert (
        read_token_store(
            spark, write_token_store(no_docs, str(tmp_path), tokenizer_path, 1)
        ).collect()
        == []
    )
