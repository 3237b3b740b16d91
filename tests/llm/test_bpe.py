"""Test the dynamic programming BPE implementation against the `tokenizers` library."""

import json
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyloom.llm.bpe import ByteLevelBPE, decode_documents, encode_documents
from tallyloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_digests
from tallyloom.llm.tokens import pack_ids, get_tokenizer_path, unpack_ids
from tests.llm.corpus import edge_case_document_rows, sort_nulls_first
from tests.support.running import values

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\xa0",
        "a",
        "aa",
        "the",
        "'s",
        "00",
        "..",
        "=",
        "😀",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def coder(path):
    return ByteLevelBPE(Path(path).read_text(encoding="utf-8"))


@settings(max_examples=1000, deadline=None)
@given(text=st.lists(FRAGMENTS | st.text(max_size=4)).map("".join))
def test_encoding_matches_library_and_round_trips(coder, library, text):
    ids = coder.encode(text.encode())
    assert unpack_ids(ids) == library.encode(text, add_special_tokens=False).ids
    assert coder.decode(ids) == text


@settings(deadline=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)))
def test_decoding_invalid_utf8_and_unknown_ids_matches_library(coder, library, ids):
    assert coder.decode(pack_ids(ids)) == library.decode(ids, skip_special_tokens=False)


@settings(deadline=None)
@given(text=st.text("abc", max_size=30))
def test_handles_merge_ties_and_unreachable_tokens(text):
    merges = [
        ("a", "a"),
        ("a", "b"),
        ("b", "c"),
        ("a", "bc"),
        ("aa", "aa"),
        ("aa", "a"),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert (
        unpack_ids(ByteLevelBPE(tokenizer.to_str()).encode(text.encode()))
        == tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_token_digests_match_library(spark, library, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in values(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(value).hexdigest() for value in hash_inputs))
        )
    assert values(token_digests(spark, folder)) == expected


def test_encoded_documents_decode_to_original_text(awkward, path):
    encoded_df = encode_documents(awkward, path).selectExpr(
        "doc_id", "nullif(ids, X'') AS ids"
    )
    expected = sort_nulls_first(
        (doc_id, text or "") for doc_id, text in edge_case_document_rows()
    )
    assert values(decode_documents(encoded_df, path)) == expected


def test_rejects_incompatible_tokenizers(awkward, library):
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_documents(awkward, get_tokenizer_path(WORD_TOKENIZER))
    tokenizer_config = json.loads(library.to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteLevelBPE(json.dumps(tokenizer_config))
