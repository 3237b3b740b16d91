"""Test sequence packing against full-text encoding with the tokenizers library."""

import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm.packing import assemble_sequences, pack_documents
from tallyloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, packed_pieces
from tallyloom.llm.text_encoder import build_text_encoder
from tallyloom.llm.tokens import pack_ids, get_tokenizer_path, unpack_ids
from tests.llm.corpus import edge_case_document_rows, make_documents, sort_nulls_first

FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\xa0", "\u0301", "İ", "'s", "<|endoftext|>", "ab"]
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return build_text_encoder(
        Path(path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(text=st.lists(FRAGMENTS | st.text(max_size=3)).map("".join))
def test_word_cache_does_not_change_token_ids(encoders, text):
    encode, tokenizer = encoders
    assert (
        unpack_ids(encode(text.encode()))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("length", [7, 2048])
def test_pieces_are_contiguous_and_reconstruct_every_document(awkward, ids_of, length):
    pieces = pack_documents(
        awkward, get_tokenizer_path(WORD_TOKENIZER), 1, length
    ).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))

    global_offsets = [piece.sequence_id * length + piece.offset for piece in pieces]
    assert global_offsets == [0, *accumulate(piece.length for piece in pieces[:-1])]
    assert all(0 < piece.length <= length - piece.offset for piece in pieces)
    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(unpack_ids(piece.ids))
    expected = [(doc_id, ids_of(text)) for doc_id, text in edge_case_document_rows()]
    assert sort_nulls_first(reconstructed) == sort_nulls_first(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir, ids_of):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in docs.collect()}
    token_counts = defaultdict(int)
    for piece in packed_pieces(spark, sample_dir).collect():
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_ids(expected_ids))
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


@pytest.mark.parametrize("last, padding", [("d e f", [9, 9, 9]), ("d e", [])])
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, ids_of, last, padding
):
    docs = make_documents(spark, [(1, "a b c"), (2, None), (3, last)], partitions=1)
    pieces = pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), 1, sequence_length=6
    )

    first, second = sorted(
        assemble_sequences(pieces, pad_id=9, sequence_length=6).collect()
    )

    assert unpack_ids(first.ids + second.ids) == [
        *ids_of("a b c"),
        1,
        *ids_of(last),
        *padding,
    ]
    assert list(map(tuple, first.boundaries)) == [
        (0, 4, 1, 0),
        (4, 1, 2, 0),
        (5, 1, 3, 0),
    ]


def test_empty_table_returns_no_pieces(spark, empty_dir):
    assert packed_pieces(spark, empty_dir).collect() == []
