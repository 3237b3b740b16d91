"""Token id storage. Each row packs its ids into one binary value of little-endian 32-bit integers.

Training data loaders memory-map this layout, and Spark can slice, concatenate and hash it without
unpacking individual ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TOKEN_ID_BYTES = 4

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | dict(
    zip(_NON_PRINTABLE_BYTES, count(256))
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON (a few megabytes) so that only the driver needs the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / TOKEN_ID_BYTES).cast("bigint")
