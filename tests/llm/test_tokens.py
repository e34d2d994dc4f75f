"""Round-trip and reference library parity tests for the rANS coder, token store and SentencePiece codec."""

import zlib
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowsieve.llm import queries
from flowsieve.llm.arrays import as_lists
from flowsieve.llm.rans import FrequencyTable
from flowsieve.llm.sentence_pieces import (
    PieceCodec,
    Segmenter,
    decode_pieces,
    encode_pieces,
    piece_encoder,
)
from flowsieve.llm.token_store import TokenStore
from flowsieve.llm.tokenizing import (
    WordCache,
    flatten_ids,
    library_encoder,
    read_vocabulary,
)
from flowsieve.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, make_df


@pytest.fixture(scope="module")
def piece_model():
    return read_vocabulary(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(piece_model):
    return SentencePieceProcessor(model_proto=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(piece_model)


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.WORD_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]


def generate_skewed_ids(size):
    return np.minimum(np.random.default_rng(size).zipf(1.3, size), 70_000)


@pytest.mark.parametrize("size", [0, 1, 513, 1025, 200_001])
def test_rans_block_supports_full_and_range_decoding(size):
    for ids in (generate_skewed_ids(size), np.full(size, 7)):
        table = FrequencyTable.from_counts(np.bincount(ids))
        block = table.encode(ids)
        assert np.array_equal(table.decode(block), ids)
        assert np.array_equal(
            table.decode(block, size * 2 // 3, size * 3 // 4),
            ids[size * 2 // 3 : size * 3 // 4],
        )


def test_rans_compresses_near_entropy_and_detects_corruption():
    ids = generate_skewed_ids(500_000)
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    block = table.encode(ids)
    assert 8 * len(block) < 1.04 * -np.log2(counts[ids] / len(ids)).sum()
    with pytest.raises(ValueError, match="damaged"):
        table.decode(block[:999] + bytes([block[999] ^ 1]) + block[1000:])
    with pytest.raises(ValueError, match="another frequency table"):
        FrequencyTable.from_counts(counts + 1).decode(block)
    with pytest.raises(ValueError, match="missing"):
        table.encode(np.array([0]))


@pytest.mark.usefixtures("as_if_large")
def test_token_store_preserves_reference_ids_in_order_for_edge_cases(
    spark, tmp_path, word_ids
):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "shard", "tie_break"
    )
    encode = library_encoder(
        spark, read_vocabulary(queries.WORD_TOKENIZER), by_word=True
    )
    store = TokenStore.write(
        docs_df, str(tmp_path), encode, queries.END_ID, ids_per_block=300
    )
    rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert_same_rows(
        store.documents().select("doc_id", "ids"),
        [(doc_id, word_ids(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert [row.doc_id for row in rows] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        None,
        None,
    ]
    assert [*(row.start for row in rows), store.total_ids] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ]

    sequence = [token for row in rows for token in row.ids]
    stop = store.total_ids - 50
    assert [
        token
        for _, ids in sorted(collect_rows(store.between(20_000, stop)))
        for token in ids
    ] == sequence[20_000:stop]
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(docs_df.limit(0), str(tmp_path), encode, queries.END_ID)


def test_empty_corpus_creates_empty_store(spark, tmp_path, piece_model):
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), piece_encoder(spark, piece_model), 2
    )
    assert (store.total_ids, store.documents().collect()) == (0, [])


def test_tokenizers_match_reference_libraries_on_sample_corpus(
    spark, sample_dir, word_ids, processor
):
    texts = sorted(
        collect_rows(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    expected, start = [], 0
    for doc_id, text in texts:
        ids = word_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(queries.stored_token_index(spark, sample_dir), expected)
    pieces_df = queries.sentence_piece_ids(spark, sample_dir).select(
        "doc_id", "ids", "round_trip"
    )
    assert sorted(collect_rows(pieces_df)) == [
        (doc_id, processor.encode(text), True) for doc_id, text in texts
    ]


def test_cache_eviction_does_not_change_token_ids():
    cache = WordCache(
        lambda words: flatten_ids([list(word.encode()) for word in words]), capacity=10
    )
    rng = Random(0)
    for _ in range(9):
        words = [str(rng.randrange(200)) for _ in range(30)]
        ids, sizes = cache.encode(pa.array(words, pa.large_string()), np.array([0, 30]))
        assert bytes(ids.tolist()).decode() == "".join(words) and sizes.tolist() == [
            len(ids)
        ]


@settings(deadline=None, derandomize=True, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁aeinst.,;()\n\r=", max_size=60), max_size=5))
def test_bpe_encoding_matches_sentencepiece_on_arbitrary_text(codec, processor, texts):
    id_lists = as_lists(*codec.encode(pa.array(texts, pa.string())))
    assert id_lists.to_pylist() == [processor.encode(text) for text in texts]
    assert codec.decode(id_lists).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_search_finds_optimal_segmentation():
    rng = Random(0)
    words = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    ]
    scores = {
        piece: -rng.uniform(1, 9) for piece in ["a", "b", *rng.sample(words[:30], 15)]
    }

    def enumerate_segmentations(word):
        for split_flags in product([False, True], repeat=len(word) - 1):
            boundaries = [
                0,
                *(
                    position
                    for position, is_split in enumerate(split_flags, 1)
                    if is_split
                ),
                len(word),
            ]
            yield [word[start:end] for start, end in pairwise(boundaries)]

    def score(pieces):
        return sum(scores.get(piece, -999) for piece in pieces)

    words.sort()
    for word, pieces in zip(
        words, Segmenter(scores, by_merges=False).segment(words), strict=True
    ):
        assert "".join(pieces) == word and score(pieces) == pytest.approx(
            max(map(score, enumerate_segmentations(word)))
        )


def test_piece_encoding_round_trips_edge_case_rows(spark, piece_model):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "ids")
    decoded_df = decode_pieces(encode_pieces(docs_df, piece_model), piece_model).select(
        "doc_id", "text"
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert encode_pieces(docs_df.limit(0), piece_model).collect() == []


def test_decoding_matches_sentencepiece_on_edge_case_ids(spark, piece_model, processor):
    id_lists = [
        [],
        [1, 264, 2],
        [0, 264],
        [3 + 0xE2, 3 + 0x82, 264],
        [3 + 32, 264],
        [259, 264],
    ]
    ids_df = make_df(
        spark, "ids ARRAY<INT>", zip([*id_lists, None, [None, -1, 32_000]], strict=True)
    )
    expected = [
        processor.decode(ids) if ids else "" for ids in [*id_lists, [], [0, 0, 0]]
    ]
    assert_same_rows(
        decode_pieces(ids_df, piece_model).select("text"), zip(expected, strict=True)
    )
