"""Licence detection by canonical digest, using only built-in Spark functions.

Copies of a licence vary in case, line breaks, punctuation, copyright line and the spelling of a few
words. Each text is normalised to remove these differences and joined to the known licences on its
SHA-256 digest. Only whole texts and whole lines match, so changing a single word, such as adding
"not", prevents a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
    xxhash64,
)

from counterweight.llm.hot_keys import look_up
from counterweight.llm.licence_catalogue import load_known_licences
from counterweight.llm.texts import text_or_empty

# Maps spelling variants to their canonical form. Applied after whitespace is removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "artefact": "artifact",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "dgement": "dgment",
    "ence": "ense",
    "enci": "ensi",
    "enco": "enso",
    "https": "http",
    "ll": "l",
    "logue": "log",
    "our": "or",
    "practise": "practice",
    "programme": "program",
    "whilst": "while",
    "z": "s",
}

# Require a year, placeholder or copyright symbol to avoid matching wrapped sentences that start
# with "copyright". The match includes "all rights reserved" if it follows on the next line.
_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n]{0,40}?"
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|(?:\(c\)|©)[ \t]*(?:\d{4}|copyright))"
    r".*(?:\n[^\p{L}\p{N}]*+all rights reserved)?"
)


def _normalise_lines(text: Column | str) -> Column:
    """Lowercase the text and remove copyright lines, punctuation and whitespace except newlines."""
    lines = replace(lower(text_or_empty(text)), lit("\r"), lit("\n"))
    return regexp_replace(
        regexp_replace(lines, _COPYRIGHT_LINE_PATTERN, ""), r"[^\p{L}\p{N}&\n]+", ""
    )


def _normalise_spelling(text: Column | str) -> Column:
    for variant, canonical in {"\n": "", **EQUIVALENT_SPELLINGS}.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the text's canonical form."""
    return sha2(_normalise_spelling(_normalise_lines(text)), 256)


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Match each document's full text and individual lines against the known licences.

    ``licences`` has ``licence_id`` and ``text`` columns and defaults to the built-in catalogue. If
    several ids share a canonical text, the first in sort order is used. Empty text never matches.

    Returns ``doc_id``, ``canonical_sha256``, ``licence_id`` (the full-text match, or null) and
    ``notices`` (the sorted ids matched by individual lines). Null text is treated as empty. Rows
    with a duplicate or null ``doc_id`` produce one result per distinct text.
    """
    licences = load_known_licences(docs.sparkSession) if licences is None else licences
    catalogue = licences.groupBy(canonical_digest("text").alias("digest")).agg(
        F.min("licence_id")
    )
    catalogue = catalogue.filter(col("digest") != canonical_digest(lit("")))

    text_hash = xxhash64(text_or_empty("text")).alias("variant")
    normalised = docs.select(
        "doc_id", text_hash, _normalise_lines("text").alias("bare")
    )
    full_text_and_lines = array_prepend(split("bare", "\n"), col("bare"))
    exploded = normalised.select(
        "doc_id", "variant", posexplode_outer(full_text_and_lines)
    )
    is_full_text = col("pos") == 0
    licence_id = col("licence_id")
    digests = exploded.filter(is_full_text | (col("col") != "")).select(
        "doc_id",
        "variant",
        "pos",
        sha2(_normalise_spelling("col"), 256).alias("digest"),
    )
    joined = look_up(
        digests, col("digest"), catalogue, "licence_id", spread_by="doc_id"
    )
    aggregations = [
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        F.max(when(is_full_text, licence_id)).alias("licence_id"),
        sort_array(collect_set(when(~is_full_text, licence_id))).alias("notices"),
    ]
    grouped = joined.filter(is_full_text | licence_id.isNotNull()).groupBy(
        "doc_id", "variant"
    )
    return grouped.agg(*aggregations).drop("variant")
