"""Words of a text as UTF-8 bytes, and numeric codes for them.

A word is a run of bytes other than the space and the control characters 0x09 to 0x0D,
which is what ``bytes.split()`` yields; ``bytes.lower()`` lower-cases A-Z and nothing else.
Texts travel to Python as binary columns, so no character is decoded or replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: The same words for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def utf8(text: str | Column) -> Column:
    """The bytes of a string column; null gives no bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def crc_remainder(key: str, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor
