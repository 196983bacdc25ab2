"""Test the licence classifier on notices that are not in its training data."""

from __future__ import annotations

import re
from itertools import chain, groupby

import pytest

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    values,
)
from tillwork import Tables
from tillwork.llm.licence_notices import (
    NOTICE_SUFFIXES,
    NOTICES,
    NOTICE_PREFIXES,
    SPELLING_REPLACEMENTS,
)
from tillwork.llm.licences import NGRAM_SIZES, UNKNOWN, fit_licence_model, scan_licences
from tillwork.llm.queries import declared_licences

UNSEEN_NOTICES = {
    "The code in this folder is provided under the MIT licence.": ["MIT"],
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");': ["Apache"],
    "Foo is distributed under the GNU Lesser General Public License v2.1.": ["LGPL"],
    "Our server is licensed under the GNU Affero General Public License.": ["AGPL"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": [
        "CC-BY-SA"
    ],
    "Photo licensed under CC BY 4.0.": ["CC-BY"],
    f"{generate_text(1, 200)}. © 2021 Example Ltd. ALL RIGHTS RESERVED. {generate_text(2, 200)}.": [
        "proprietary"
    ],
    "Code licensed under the BSD license.\r\nData licensed under CC BY-NC 4.0.": [
        "BSD",
        "CC-BY-NC",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "// SPDX-License-Identifier: (GPL-2.0 OR BSD-3-Clause)": ["BSD", "GPL"],
    "Licensed under the MIT License. Parts are licensed under the GNU General Public License.": [
        "GPL",
        "MIT",
    ],
    "Available under the Creative Commons Attribution Non-Commercial Licence.": [
        "CC-BY-NC"
    ],
    "He lost his driving license under the new public order rules.": [],
    "Licensed under the Wobbly Widget Agreement.": [],
    "The general public was not told of all the rights it has.": [],
}

UNKNOWN_LICENCE_TEXTS = [
    "Licensed under the Elastic License, Version 2.0.",
    "Licensed under the Server Side Public License.",
    "Licensed under the Eclipse Public License.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: BUSL-1.1",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the Artistic License 2.0.",
    "This project is licensed under the European Union Public Licence.",
    "Licensed under the GNU Free Documentation License.",
    "Licensed under the Common Development and Distribution License.",
    "This font is licensed under the SIL Open Font License, Version 1.1.",
]


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_licence_model(Tables(spark, sample)["documents"])


def test_detects_unseen_notices_without_false_positives(spark, model):
    result_df = scan_licences(
        create_documents_df(spark, enumerate(UNSEEN_NOTICES)), model
    )
    assert dict(values(result_df, "doc_id", "licences")) == dict(
        enumerate(UNSEEN_NOTICES.values())
    )


def test_flags_unknown_licence_even_alongside_permissive_licence(spark, model):
    mixed_notices = [
        f"Licensed under the ISC License. {notice}" for notice in UNKNOWN_LICENCE_TEXTS
    ]
    for row in scan_licences(
        create_documents_df(spark, enumerate(UNKNOWN_LICENCE_TEXTS + mixed_notices)),
        model,
    ).collect():
        assert row.licences == ["ISC"] * (row.doc_id >= len(UNKNOWN_LICENCE_TEXTS)), row
        assert row.needs_review and UNKNOWN in [
            finding.family for finding in row.findings
        ], row


def test_scores_match_brute_force_sum_of_ngram_weights(model):
    def tokenize(text: str) -> list[str]:
        for variant, canonical in SPELLING_REPLACEMENTS.items():
            text = lower_ascii(text).replace(variant, canonical)
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    def get_feature_ids(*words: str) -> set[int]:
        return set(model.classifier.indicators([" ".join(words).encode()])[1].tolist())

    vocabulary = set(
        tokenize(
            " ".join([*chain(*NOTICES.values()), *NOTICE_PREFIXES, *NOTICE_SUFFIXES])
        )
    )
    texts = [*UNSEEN_NOTICES, *UNKNOWN_LICENCE_TEXTS, ""]
    for text, scores in zip(
        texts, model.classifier.scores([text.encode() for text in texts])
    ):
        runs = groupby(tokenize(text), vocabulary.__contains__)
        words = [
            word
            for is_known, run in runs
            for word in (run if is_known else ["foreign"])
        ]
        ngrams = {
            tuple(words[i : i + n])
            for n in NGRAM_SIZES
            for i in range(len(words) - n + 1)
        }
        feature_ids = [
            n
            for g in ngrams
            for n in get_feature_ids(*g)
            - get_feature_ids(*g[1:])
            - get_feature_ids(*g[:-1])
        ]
        expected = (
            model.classifier.weights[:, feature_ids].sum(axis=1) + model.classifier.bias
        )
        assert scores == pytest.approx(expected)


def test_prediction_without_template_match_is_an_unconfirmed_finding(spark, model):
    documents_df = create_documents_df(
        spark, [(1, "Welcome!\n\nWe put all of it under the MIT license.")]
    )
    (row,) = scan_licences(documents_df, model, min_resemblance=0.9).collect()
    assert row.licences == []
    assert [
        (f.paragraph, f.family, f.resemblance, f.confirmed) for f in row.findings
    ] == [(1, "MIT", 0.75, False)]


def test_edge_case_rows_and_empty_tables_have_no_licences(spark):
    result_df = declared_licences(
        spark,
        {
            "documents": add_conflicting_columns(
                create_documents_df(spark, make_edge_case_rows())
            )
        },
    )
    assert values(result_df) == sort_rows(
        (doc_id, [], False, []) for doc_id, _ in make_edge_case_rows()
    )
    assert declared_licences(
        spark, {"documents": create_documents_df(spark, [])}
    ).isEmpty()


def test_detects_notices_in_sample_documents(spark, sample, model):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT Lic",
    }
    keywords["proprietary"] = "rights reserved"
    documents_df = Tables(spark, sample)["documents"]
    for row in (
        scan_licences(documents_df, model).join(documents_df, "doc_id").collect()
    ):
        assert row.licences == [
            family for family, keyword in keywords.items() if keyword in row.text
        ]
