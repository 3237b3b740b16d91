"""Byte-level BPE by dynamic programming over prefixes, matching the tokenizers library's ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
compatible, meaning that BPE would leave the pair unchanged (Berglund and van der Merwe, 2023). So
each prefix has a unique last token: among the tokens ending there, the one compatible with the
last token of the preceding prefix. An Aho-Corasick automaton finds the tokens that are suffixes of
each prefix, and backtracking from the end recovers the encoding. Runtime is linear even for a
single, arbitrarily long word.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable
from functools import cache, lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tallyloom.llm.tokens import (
    BYTE_TO_UNICODE,
    broadcast_tokenizer,
    pack_ids,
    unpack_ids,
)
from tallyloom.llm.workers import BoundedCache, text_udf, to_utf8_bytes

# Byte-level BPE pre-tokenizer regex; L, N and S are the letter, number and whitespace classes.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without adding BOS or EOS.

    Special tokens in the text are mapped to their ids. Null or empty text produces no ids.
    Duplicate rows and null document ids pass through, empty input gives no rows, and other columns
    are ignored. Raises if the tokenizer file does not describe a plain byte-level BPE.
    """
    encode_udf = _make_tokenizer_udf(
        docs, tokenizer_path, ByteLevelBPE.encode, "binary"
    )
    return docs.select("doc_id", encode_udf(to_utf8_bytes("text")).alias("ids"))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = _make_tokenizer_udf(
        encoded, tokenizer_path, ByteLevelBPE.decode, "string"
    )
    return encoded.select(
        "doc_id", decode_udf(F.coalesce("ids", F.lit(b""))).alias("text")
    )


def round_trip_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the output of `encode_documents` plus the `decoded` text, in a single pass."""

    def round_trip(tokenizer: ByteLevelBPE, text: bytes) -> tuple[bytes, str]:
        ids = tokenizer.encode(text)
        return ids, tokenizer.decode(ids)

    round_trip_udf = _make_tokenizer_udf(
        docs, tokenizer_path, round_trip, "struct<ids: binary, decoded: string>"
    )
    return docs.select(
        "doc_id", round_trip_udf(to_utf8_bytes("text")).alias("both")
    ).select("doc_id", "both.*")


class ByteLevelBPE:
    """A byte-level BPE encoder and decoder. The automaton reads bytes as Latin-1 strings."""

    def __init__(self, tokenizer_json: str):
        config = _parse_tokenizer_config(tokenizer_json)
        vocab = config["model"]["vocab"]
        unicode_to_byte = {symbol: byte for byte, symbol in BYTE_TO_UNICODE.items()}
        id_to_token = {
            id_: token.translate(unicode_to_byte) for token, id_ in vocab.items()
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._bytes = {
            id_: token.encode("latin-1") for id_, token in id_to_token.items()
        }
        self._bytes |= {id_: content.encode() for content, id_ in self._special.items()}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Map each token that BPE can produce to the (rank, left, right) of the merge that forms it.
        self._made = {
            id_: (-1, id_, id_) for id_, token in id_to_token.items() if len(token) == 1
        }
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right = vocab[first], vocab[second]
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right)
            ):
                self._made[vocab[first + second]] = (rank, left, right)
                self._ranks[left, right] = rank

        self._suffixes = ahocorasick.Automaton()
        for id_ in self._made:
            self._suffixes.add_word(id_to_token[id_], (id_, len(id_to_token[id_])))
        self._suffixes.make_automaton()
        self._compatible = BoundedCache(
            lambda pair: self._stay_apart(*pair), capacity=300_000
        )
        self._known = BoundedCache(self._encode_piece, capacity=600_000)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        encoded = []
        for index, part in enumerate(
            self._specials.split(text.decode(errors="replace"))
        ):
            if index % 2:
                encoded.append(pack_ids([self._special[part]]))
            else:
                pieces = _compile_pretokenizer_pattern(
                    wide=bool(_NON_BMP_PATTERN.search(part))
                ).findall(part)
                encoded.append(b"".join(map(self._known.__getitem__, pieces)))
        return b"".join(encoded)

    def decode(self, ids: bytes) -> str:
        """Decode packed token ids to text."""
        tokens = filter(None, map(self._bytes.get, unpack_ids(ids)))
        return b"".join(tokens).decode(errors="replace")

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1")
        last_tokens: list[int | None] = [None] * len(symbols)
        compatible = self._compatible
        for end, (token, size) in self._suffixes.iter(symbols):
            if last_tokens[end] is None and (
                size > end or compatible[last_tokens[end - size], token]
            ):
                last_tokens[end] = token
        reversed_ids, end = [], len(symbols) - 1
        while end >= 0:
            reversed_ids.append(last_tokens[end])
            end -= len(self._bytes[last_tokens[end]])
        return pack_ids(reversed_ids[::-1])

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE would leave this token pair unchanged.

        Undoes the merges next to the token boundary, latest first, and checks that no merge across
        the boundary would have been applied earlier.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._made[left]
            right_rank, right_prefix, _ = self._made[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so one across the boundary wins a tie here.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _make_tokenizer_udf(
    df: DataFrame,
    tokenizer_path: str,
    func: Callable[[ByteLevelBPE, bytes], object],
    return_type: str,
) -> Callable[[Column], Column]:
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    _parse_tokenizer_config(tokenizer_broadcast.value)
    return text_udf(
        lambda value: func(_get_tokenizer(tokenizer_broadcast.value), value),
        return_type,
    )


@lru_cache(maxsize=1)
def _get_tokenizer(tokenizer_json: str) -> ByteLevelBPE:
    return ByteLevelBPE(tokenizer_json)


def _parse_tokenizer_config(tokenizer_json: str) -> dict:
    """Parse a tokenizer config, rejecting unsupported features that would change the token ids."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        or any(chr(symbol) not in model["vocab"] for symbol in BYTE_TO_UNICODE.values())
    ):
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    return config


@cache
def _compile_pretokenizer_pattern(wide: bool) -> re.Pattern[str]:
    """Compile the pre-tokenizer regex.

    Character classes come from the tokenizers library because they vary between Unicode versions.
    BMP-only classes match much faster, so higher code points are included only if `wide` is set.
    """
    code_points = [
        *range(0xD800),
        *range(0xE000, sys.maxunicode + 1 if wide else 0x10000),
    ]
    all_chars = "".join(map(chr, code_points))

    def build_char_class(category: str) -> str:
        chars = set(
            normalizers.Replace(Regex(f"[^{category}]+"), "").normalize_str(all_chars)
        )
        range_starts = sorted(c for c in chars if chr(ord(c) - 1) not in chars)
        range_ends = sorted(c for c in chars if chr(ord(c) + 1) not in chars)
        return "".join(
            f"{first}-{last}" for first, last in zip(range_starts, range_ends)
        )

    return re.compile(
        _PRETOKENIZER_TEMPLATE.format(
            L=build_char_class(r"\p{L}"),
            N=build_char_class(r"\p{N}"),
            S=build_char_class(r"\s"),
        )
    )
