"""Tests for license detection on synthetic notices and against a brute-force template match."""

from itertools import pairwise
from random import Random
from textwrap import fill

import pytest

from hirevault.llm.license_templates import LICENSE_TEXTS
from hirevault.llm.licenses import with_licenses
from tests.llm.corpus import assert_keeps_other_columns, documents, make_text, table
from tests.support.compare import assert_same_rows


def test_detects_notices_and_headers_anywhere_in_text(spark):
    header = fill(
        LICENSE_TEXTS["LGPL-3.0"][0], 60, initial_indent="# ", subsequent_indent="# "
    )
    cases = [
        (f"{make_text(50_000, 1)}\nRELEASED under the MIT licence", ["MIT"]),
        (f"{make_text(30, 2)}. Licensed under CC BY-NC 4.0. Ask us.", ["CC-BY-NC-4.0"]),
        (
            "This work is licensed under the GNU General Public License, version 2",
            ["GPL-2.0"],
        ),
        (f"# Copyright Nobody\n#\n{header}\n\n{make_text(200, 3)}", ["LGPL-3.0"]),
        (f"Copyright (c) Nobody\n\n{LICENSE_TEXTS['MIT'][1]}", ["MIT"]),
        (
            "SPDX-License-Identifier: ISC\nLicensed under CC BY 4.0",
            ["CC-BY-4.0", "ISC"],
        ),
        ("She was released under the condition that her license stays at MIT.", []),
        *[
            (text, [])
            for text in (None, "", "license", "Licensed under the Example License")
        ],
    ]
    rows = with_licenses(
        documents(spark, [(None, text) for text, _ in cases * 2])
    ).collect()
    assert_keeps_other_columns(rows)
    assert_same_rows([(row.text, row.licenses) for row in rows], cases * 2)
    assert all(
        (row.license is None) == (row.dice is None) == (not row.licenses)
        for row in rows
    )


def test_distinguishes_bsd_variants_without_license_name(spark):
    terms = [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
        # The copyright holder's name is a placeholder.
        "3. Neither the name of Nobody nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ]
    cases = []
    for license_id, clauses in (("BSD-2-Clause", terms[:3]), ("BSD-3-Clause", terms)):
        disclaimer = [
            text[text.index("THIS SOFTWARE") :]
            for text in LICENSE_TEXTS.get(license_id, [])[1:]
        ]
        for separator in ("\n", "\n\n"):
            text = "\n\n".join(
                [separator.join(map(fill, clauses)), *map(fill, disclaimer)]
            )
            header = "# " + text.replace("\n", "\n# ")
            embedded = [
                f"{make_text(300, 1)}\n\n{part}\n\n{make_text(300, 2)}"
                for part in (text, header)
            ]
            cases += [
                (document, [license_id])
                for document in (text, " ".join(text.split()), *embedded)
            ]
    result_df = with_licenses(documents(spark, enumerate(text for text, _ in cases)))
    assert_same_rows(result_df.select("text", "licenses").collect(), cases)


@pytest.mark.usefixtures("nothing_is_small")
def test_size_filter_has_no_false_negatives(spark):
    rng = Random(11)

    def make_random_text():
        return " ".join(rng.choices("abcd", k=rng.randint(1, 25)))

    def find_best_match(text):
        bigrams, matches = set(pairwise(text.split())), []
        for license_id, template_text in templates:
            template_bigrams = set(pairwise(template_text.split()))
            if bigrams and 10 * len(bigrams & template_bigrams) >= 4 * (
                len(bigrams) + len(template_bigrams)
            ):
                matches.append(
                    (
                        license_id,
                        2
                        * len(bigrams & template_bigrams)
                        / (len(bigrams) + len(template_bigrams)),
                    )
                )
        return min(
            matches, key=lambda match: (-match[1], match[0]), default=(None, None)
        )

    templates = [(f"L{n % 9}", make_random_text()) for n in range(20)]
    texts = [make_random_text() for _ in range(150)]
    templates_df = table(
        spark,
        "license STRING, text STRING",
        [*templates * 2, (None, "a b"), ("X", None)],
    )
    docs_df = documents(spark, enumerate(texts))
    result_df = with_licenses(docs_df, templates_df).select("doc_id", "license", "dice")
    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert 30 < sum(license_id is not None for _, license_id, _ in expected) < 120
    assert_same_rows(result_df.collect(), expected)
