"""Tests for token counts and shards, compared with reference tokenizers run on unsplit text."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabfit.llm import encoding, queries
from tabfit.llm.encoding import TextEncoder, get_tokenizer_path
from tabfit.llm.id_cache import KEY_BYTES, TokenIdCache
from tabfit.llm.token_counts import TokenCountTable, TokenCounter
from tabfit.llm.token_shards import Shard, TokenShards
from tabfit.llm.wavelet import WaveletMatrix
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import assert_rows, data_dir, get_physical_plan, collect_sorted_rows, run_sql

WORDS, BYTES, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def encode_with_reference_tokenizer(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [result.ids for result in encoded]


def encode_with_custom_encoder(encoder, texts):
    ids, offsets = encoder.encode(pa.array([(t or "").encode() for t in texts], pa.large_binary()))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


def load_sample_documents():
    return zip(*collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", data_dir("sf0.01"))))


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_BITS", 9)
    whitespace = [character for character in map(chr, range(0x3001)) if character.isspace()]
    fragments = [*whitespace, *"      aZ7.,;:!?'<|éΣ\u0301\u180e\u200b\x00😀"]
    fragments += "'s", "'ll", "<|endoftext|>", "\u0338", *(f"a{mark}" for mark in punctuation)
    rng, encoder = random.Random(3), TextEncoder(get_tokenizer_path(name))
    for _ in range(8):
        texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)]
        assert encode_with_custom_encoder(encoder, texts) == encode_with_reference_tokenizer(get_tokenizer_path(name), texts)
    assert encode_with_custom_encoder(encoder, EDGE_CASE_TEXTS) == encode_with_reference_tokenizer(get_tokenizer_path(name), EDGE_CASE_TEXTS)
    char_texts = [f" a{character}b {character}" for character in map(chr, range(0x300))]
    assert encode_with_custom_encoder(encoder, char_texts) == encode_with_reference_tokenizer(get_tokenizer_path(name), char_texts)
    assert encode_with_custom_encoder(encoder, ["", None]) == [[], []]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_supported_tokenizers_split_text_into_pre_tokens(name):
    pre_tokens = TextEncoder(get_tokenizer_path(name)).split(pa.array([b"to be, to be"], pa.large_binary()))
    assert pre_tokens.distinct.to_pylist() == [b"to", b" be", b",", b" to"]


def test_context_dependent_tokenizer_falls_back_to_unsplit_text(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    assert encode_with_custom_encoder(TextEncoder(str(path)), EDGE_CASE_TEXTS) == encode_with_reference_tokenizer(str(path), EDGE_CASE_TEXTS)


def test_cache_hits_are_correct_despite_evictions():
    rng, cache, hits = random.Random(5), TokenIdCache(bits=6), 0
    words = [b"a", b"a\0", b"\0", *(b"x" * (KEY_BYTES + delta) for delta in (-1, 0, 1))]
    words += (b"%d" % i for i in range(60))
    packed_ids = {word: rng.randbytes(4 * rng.choice([0, 1, 3, 30])) for word in words}
    for _ in range(300):
        keys = pa.array(rng.sample(words, rng.choice([0, 5, 20, 66])), pa.large_binary())
        is_hit, cached_ids = cache.find(keys)
        assert cached_ids.to_pylist() == [packed_ids[word] for word in keys.filter(is_hit).to_pylist()]
        missing_keys = keys.filter(~is_hit)
        cache.add(missing_keys, pa.array(map(packed_ids.get, missing_keys.to_pylist()), pa.large_binary()))
        hits += len(cached_ids)
    assert hits > 1000


def test_token_count_table_matches_only_stored_keys():
    stored_keys = [b"a", b"a\0", b"\0", b"x" * 15, *(b"%d" % i for i in range(5000))]
    missing_keys = [b"a\0\0", b"x" * 16, b"x" * 300, *(b"%d" % i for i in range(5000, 9000))]
    token_counts = np.arange(len(stored_keys)) % 7
    lookup = TokenCountTable(pa.array(stored_keys, pa.large_binary()), token_counts).lookup
    actual = lookup(pa.array(stored_keys + missing_keys, pa.large_binary()))
    assert actual.tolist() == [*token_counts, *[-1] * len(missing_keys)]


@pytest.mark.parametrize(("name", "entries"), [(WORDS, 50), (BYTES, 100_000)])
def test_counts_tokens_in_edge_case_rows_without_shuffle(odd_docs, odd_rows, name, entries):
    path, texts = get_tokenizer_path(name), [row[1] or "" for row in odd_rows]
    counts_df = TokenCounter.fit(
        odd_docs.repartition(11), path, table_entries=entries
    ).count(odd_docs)
    expected = zip(odd_rows, texts, encode_with_reference_tokenizer(path, texts), strict=True)
    assert_rows(counts_df, [(row[0], len(text.encode()), len(ids)) for row, text, ids in expected])
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_produces_no_token_counts(no_docs):
    assert not TokenCounter.fit(no_docs, get_tokenizer_path(WORDS)).count(no_docs).collect()


def test_token_counts_query_matches_reference(spark):
    doc_ids, texts = load_sample_documents()
    token_counts = map(len, encode_with_reference_tokenizer(get_tokenizer_path(WORDS), texts))
    expected = [(i, len(t.encode()), n, n > 2048) for i, t, n in zip(doc_ids, texts, token_counts)]
    assert_rows(queries.token_counts(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize("length", [1, 63, 512, 1024, 150_000])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 200_000])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    rng = np.random.default_rng(length + alphabet)
    ids = (3 * rng.integers(alphabet, size=length)).astype(np.uint32)
    matrix, positions = WaveletMatrix.of(ids), rng.integers(length, size=300)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in (*ids[positions[:3]], 1):
        start, stop = sorted(rng.integers(length + 1, size=2))
        assert matrix.count(token, start, stop) == np.count_nonzero(ids[start:stop] == token)
        assert [p for batch in matrix.locate(token) for p in batch] == list(
            np.flatnonzero(ids == token)
        )


def test_edge_case_rows_round_trip_through_shards(odd_docs, odd_rows, as_if_large, tmp_path):
    path = get_tokenizer_path(BYTES)
    shards = TokenShards.write(odd_docs, f"{tmp_path}/out", path, end_id=9, shard_tokens=1000)
    actual = sorted(shards.documents().collect(), key=lambda row: row.start)
    end_offsets = np.cumsum([row.n_tokens for row in actual])
    assert [row.start for row in actual] + [shards.n_tokens] == [0, *end_offsets]
    assert [row.doc_id for row in actual] == [*sorted(row[0] for row in odd_rows[:-1]), None]
    expected = zip(odd_rows, encode_with_reference_tokenizer(path, [row[1] for row in odd_rows]), strict=True)
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(
        (row[0], np.array([*ids, 9], "<u4").tobytes()) for row, ids in expected
    )


def test_persisted_shards_support_count_and_search(spark, table, tmp_path):
    texts, path, output_dir = list(map(prose, range(40))), get_tokenizer_path(BYTES), tmp_path / "out"
    docs_df = table("doc_id int, text string", list(enumerate(texts)))
    TokenShards.write(docs_df, str(output_dir), path, end_id=0, shard_tokens=2000)
    token_rows = [
        (t, i, o) for i, ids in enumerate(encode_with_reference_tokenizer(path, texts)) for o, t in enumerate([*ids, 0])
    ]
    counts = Counter(token for token, _, _ in token_rows)
    (top_token, top_count), shards = counts.most_common(1)[0], TokenShards(spark, str(output_dir))

    assert_rows(shards.count([top_token, 0, 50_000]), [(top_token, top_count), (0, 40)])
    expected = [(position, *row[1:]) for position, row in enumerate(token_rows) if row[0] == top_token]
    assert_rows(shards.occurrences(top_token), expected)
    assert_rows(
        shards.window(1500, 3000), [(position, token_rows[position][0]) for position in range(1500, 4500)]
    )

    loaded_shards = [Shard.of(pq.read_table(file)) for file in output_dir.glob("shards/*.zstd.parquet")]
    assert len(loaded_shards) > 3 and sum(shard.tokens.count(top_token) for shard in loaded_shards) == top_count


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    shards = TokenShards.write(no_docs, f"{tmp_path}/out", get_tokenizer_path(BYTES), end_id=0)
    assert shards.n_tokens == 0 and not shards.documents().collect()


def test_token_shards_query_matches_reference(spark):
    (doc_ids, texts), expected, start = load_sample_documents(), [], 0
    for doc_id, ids in zip(doc_ids, encode_with_reference_tokenizer(get_tokenizer_path(BYTES), texts), strict=True):
        expected.append((doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4"))))
        start += len(ids) + 1
    assert_rows(queries.token_shards(spark, data_dir("sf0.01")), expected)
