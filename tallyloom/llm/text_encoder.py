"""Text encoding with the tokenizers library, several times faster when words can be cached."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, partial

from tokenizers import Tokenizer

from tallyloom.llm.tokens import BYTE_TO_UNICODE, pack_ids
from tallyloom.llm.workers import BoundedCache

Encoder = Callable[[bytes], bytes]

# About 60 MB in each Python worker.
_WORD_CACHE_SIZE = 400_000
# Latin or Cyrillic letters, which need no Unicode normalisation, plus any trailing punctuation.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿА-я]+)([!-&(-/:;?]*)")
_PROBE_TEXT = " One two,\tThree.\n\n4  five\x0b\x0c\r's ÉTÉ!?) straße### Мой "


@lru_cache(maxsize=1)
def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from UTF-8 text to packed ids, with no special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes each word independently. If it also only lowercases
    plain words and splits off their punctuation, its model can be called directly, which takes a
    fifth of the time. Encoding a probe text determines which of these fast paths apply.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    default_encoder = partial(_encode, tokenizer)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = (_PROBE_TEXT + " ".join(added_tokens)).encode()
    fast_encoders = map(
        _build_cached_encoder, (_build_plain_word_encoder(tokenizer), default_encoder)
    )
    return next(
        (encode for encode in fast_encoders if encode(probe) == default_encoder(probe)),
        default_encoder,
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _build_cached_encoder(encode_word: Encoder) -> Encoder:
    word_cache = BoundedCache(encode_word, _WORD_CACHE_SIZE)
    return lambda text: b"".join(map(word_cache.__getitem__, text.split()))


def _build_plain_word_encoder(tokenizer: Tokenizer) -> Encoder:
    tokenize = tokenizer.model.tokenize
    punctuation_cache = BoundedCache(
        lambda suffix: _encode(tokenizer, suffix.encode()), capacity=10_000
    )

    def encode(word: bytes) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not match:
            return _encode(tokenizer, word)
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
        return (
            pack_ids([token.id for token in tokenize(letters)])
            + punctuation_cache[match[2]]
        )

    return encode
