"""Helpers that operators use to read documents and split text into words."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

WHITE_SPACE = r"\x20\x09-\x0D"

# Non-ASCII spaces, quotes, dashes and similar symbols: Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(
    r"[\xa0-\xbf\U00002000-\U0000206f\U00003000-\U0000303f]"
)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, which reach Python intact even if they are not valid UTF-8."""
    return text_or_empty(text).cast("binary")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as long and ``text`` as binary."""
    return docs.select(col("doc_id").cast("long"), text_bytes("text").alias("text"))


def split_normalised_words(text: bytes) -> list[bytes]:
    """Split text into lowercase words, dropping punctuation."""
    normalised = _UNICODE_PUNCTUATION_PATTERN.sub(
        " ", text.decode(errors="replace").lower()
    )
    return normalised.encode().translate(_PUNCTUATION_TO_SPACE).split()
