"""Built-in licence catalogue, keyed by SPDX id.

Full licence texts and standard file headers are stored in ``licence_texts/``. Each file starts with
a title line that is optional when matching. Single-line notices are generated from common phrasings
and licence names.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from counterweight.functions.columns import nested_literal

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Components of a notice, e.g. "This work is / licensed under / the / MIT License".
_SUBJECTS = ("", "This work is", "This software is", "This project is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")

_VERSIONED_NAMES = {
    "Apache": ("Apache License", ["2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
}
_PLAIN_NAMES = ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    for family, (name, versions) in _VERSIONED_NAMES.items():
        for version, version_prefix in product(versions, ("", "v", "version")):
            for version_label in sorted({version, version.removesuffix(".0")}):
                yield f"{family}-{version}", f"{name} {version_prefix} {version_label}"
    for licence_id in _PLAIN_NAMES:
        yield licence_id, f"{licence_id} License"
    for short_name, full_name in _CREATIVE_COMMONS_TERMS.items():
        yield f"CC-{short_name}-4.0", f"CC {short_name} 4.0"
        yield f"CC-{short_name}-4.0", f"Creative Commons {full_name} 4.0 International License"


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence_id, text)`` for every known licence text and notice."""
    for file in sorted((files(__package__) / "licence_texts").iterdir(), key=str):
        licence_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        title, body = text.split("\n", 1)
        for heading in ("", title, f"The {title}", f"The {title} ({licence_id})"):
            yield licence_id, f"{heading}\n{body}"
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence_id in sorted(dict(_iter_licence_names())):
        yield licence_id, f"SPDX-License-Identifier: {licence_id}"
    for (licence_id, name), *prefix in product(
        _iter_licence_names(), _SUBJECTS, _VERBS, _ARTICLES
    ):
        yield licence_id, " ".join([*prefix, name])


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Load the catalogue as a DataFrame with ``licence_id`` and ``text`` columns."""
    rows = [
        {"licence_id": licence_id, "text": text}
        for licence_id, text in iter_licence_texts()
    ]
    entries = nested_literal(rows, "array<struct<licence_id: string, text: string>>")
    return spark.range(0, 1, numPartitions=1).select(inline(entries))
