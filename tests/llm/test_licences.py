"""Tests that licence matching ignores formatting and spelling variants but not wording changes."""

import re
import textwrap

from counterweight.llm import jobs
from counterweight.llm.licence_catalogue import ALL_RIGHTS_RESERVED, iter_licence_texts
from counterweight.llm.licences import scan_licences
from tests.llm.corpus import sorted_rows, read_rows, table


def licence_body(licence_id):
    text = next(text for name, text in iter_licence_texts() if name == licence_id)
    return " ".join(text.split("\n\n", 2)[2].split())


def test_detects_full_licence_texts_and_notices(spark):
    mit = licence_body("MIT")
    bsd = licence_body("BSD-3-Clause")
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    mit_upper = textwrap.fill(mit_variant.upper())
    # The copyright holders are fictional.
    cases = [
        (
            1,
            f"The MIT Licence (MIT)\r\n\r\n© 1999 Ann Example\r\n{mit_upper}",
            "MIT",
            [],
        ),
        (
            2,
            textwrap.indent(textwrap.fill(mit, 12, break_long_words=False), " * "),
            "MIT",
            [],
        ),
        (3, mit.replace("is hereby", "is not hereby"), None, []),
        (4, f"{textwrap.fill(mit)}\nNo commercial use.", None, []),
        (
            5,
            "Copyright (c) 2001, Example Ltd.\nAll rights reserved.\n"
            + textwrap.fill(bsd.replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER")),
            "BSD-3-Clause",
            [],
        ),
        (
            6,
            "filler line\n" * 30_000
            + "ALL RIGHTS RESERVED\n# SPDX-License-Identifier: ISC",
            None,
            ["ISC", ALL_RIGHTS_RESERVED],
        ),
        (7, "It was never released under the MIT License.", None, []),
        (7, "Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0", ["CC-BY-SA-4.0"]),
        (8, None, None, []),
        (None, "", None, []),
    ]
    result_df = scan_licences(table(spark, [row[:2] for row in cases * 2])).drop(
        "canonical_sha256"
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (row[0], *row[2:]) for row in cases
    )


def test_custom_catalogue_handles_ties_and_empty_texts(spark):
    entries = [
        ("b", "Our colour licence."),
        ("a", "OUR COLOR LICENSE"),
        ("c", "..."),
        ("d", None),
    ]
    catalogue_df = table(spark, entries, "licence_id string, text string")
    df = table(spark, [(1, "our\ncolour license"), (2, "?")])
    assert [
        r.licence_id for r in sorted(scan_licences(df, catalogue_df).collect())
    ] == ["a", None]
    assert scan_licences(df.limit(0), catalogue_df.limit(0)).isEmpty()


def test_job_detects_notices_without_python_udfs(spark, medium_dir, capsys):
    findings_df = jobs.licence_findings(spark, medium_dir)
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    notice_re = re.compile(
        r"(?m)^(Released under the MIT License|All rights reserved)\.$"
    )
    expected = {
        row["doc_id"] for row in read_rows(medium_dir) if notice_re.search(row["text"])
    }
    actual = {
        row.doc_id
        for row in findings_df.collect()
        if re.search("MIT|Reserved", row.notices)
    }
    assert actual == expected != set()
