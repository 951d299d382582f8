import random
from dataclasses import replace

import pytest

from clickvalue.llm.license_model import LicenseModel
from clickvalue.llm.license_scan import fit_license_model, scan_licenses
from clickvalue.llm.license_templates import standard_templates
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    generate_text,
    values,
)

# Synthetic license notices, titles and hard negatives, mapped to the expected license families.
LICENSE_NOTICE_CASES = {
    "This project is released under the MIT license, see the file.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache"],
    " * you can redistribute it under the terms of the GNU General\n * Public License.": [
        "gpl"
    ],
    "The library is distributed under the GNU Lesser General Public License 2.1.": [
        "lgpl"
    ],
    "Our server code is available under the GNU Affero General Public License.": [
        "agpl"
    ],
    "Photos are licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Text is available under CC BY-SA 3.0 unless noted.": ["cc-by-sa"],
    "The figures are licensed under CC BY 4.0.": ["cc-by"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "© 2031 Example Shop. ALL RIGHTS RESERVED.": ["proprietary"],
    "Released under the MIT License.\n\nThe logo: all rights reserved.": [
        "mit",
        "proprietary",
    ],
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": [
        "cc-by-nc"
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": [
        "cc-by-nc"
    ],
    "Creative Commons Attribution-ShareAlike-NonCommercial 2.5.": [],
    "Code is licensed under the MIT License. Data is licensed under CC BY-NC 4.0.": [
        "cc-by-nc",
        "mit",
    ],
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-3.0": ["gpl", "mit"],
    "MIT License": ["mit"],
    "License: MIT": ["mit"],
    "CC BY-NC 4.0": ["cc-by-nc"],
    "   Apache License\n   Version 2.0, January 2004": ["apache"],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["gpl"],
    "This file is not licensed under the MIT License.": [],
    "It is no longer released under the GPL, but under the BSD licence.": ["bsd"],
    "She studied at MIT and then lost her driving license.": [],
    "Licensed under the Example Corp Community License.": [],
    "The seats are all reserved, and the Apache trail is closed to the general public.": [],
    "The prisoner was released under the terms of the treaty.": [],
}


def corpus() -> list[str]:
    rng = random.Random(9)
    return [
        f"{generate_text(rng, 20)} of the {generate_text(rng, 9)} to a {generate_text(rng, 9)}."
        for _ in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        documents(spark, [*corpus(), *["All rights reserved."] * 100])
    )


def test_classifies_unseen_notices_and_ignores_hard_negatives(spark, model):
    texts = [
        f"{prefix}\n{notice}" for prefix, notice in zip(corpus(), LICENSE_NOTICE_CASES)
    ]
    rows = scan_licenses(documents(spark, texts), model).orderBy("doc_id").collect()
    assert (
        dict(zip(LICENSE_NOTICE_CASES, (row.licenses for row in rows)))
        == LICENSE_NOTICE_CASES
    )
    assert all(row.license in (row.licenses or ["unknown"]) for row in rows)
    assert all(row.findings[0].line == 1 for row in rows if row.licenses)


def test_unseen_prose_is_unknown_with_high_probability(model):
    paragraphs = [
        f"in the {generate_text(random.Random(seed), 30)}" for seed in range(50)
    ]
    assert (
        model.probabilities(model.templates.features_of(paragraphs))[:, 0].min() > 0.95
    )


def test_prediction_without_template_match_yields_unknown_license(spark, model):
    docs_df = documents(
        spark, ["This isn't covered by the Mozilla Public License, v. 2.0"]
    )
    row = scan_licenses(docs_df, model).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("mpl", False)
    ]
    assert row.license == "unknown"


@pytest.mark.parametrize("seed", range(3))
def test_classifies_standalone_license_names_across_seeds(seed):
    family_by_name = {
        "Mozilla Public License, v. 2.0": "mpl",
        "Apache License, Version 2.0": "apache",
        "GNU Lesser General Public License": "lgpl",
    }
    model = LicenseModel.train(standard_templates(), corpus(), seed)
    probabilities = model.probabilities(
        model.templates.features_of(list(family_by_name))
    )
    assert [
        model.classes[class_index] for class_index in probabilities.argmax(1)
    ] == list(family_by_name.values())
    assert probabilities.max(1).min() > 0.8


def test_probability_ties_resolve_to_license_on_first_line(spark, model):
    constant_model = replace(model, weights=0 * model.weights, bias=0 * model.bias + 9)
    docs_df = documents(
        spark, ["BSD License.\nMIT License.", "MIT License or BSD License."]
    )
    assert values(scan_licenses(docs_df, constant_model), "doc_id", "license") == [
        (0, "bsd"),
        (1, "mit"),
    ]


def test_detects_injected_templates_with_high_recall_and_no_false_positives(
    spark, model
):
    rng, lines = random.Random(3), corpus()
    templates = standard_templates()
    samples = [[template] for template in templates] + [
        rng.sample(templates, 2) for _ in range(200)
    ]
    texts = [
        " ".join(f"{rng.choice(lines)} See {text}." for _, text in sample)
        for sample in samples
    ]
    rows = values(scan_licenses(documents(spark, texts), model), "doc_id", "licenses")
    pairs = [
        (set(licenses), set(dict(sample)))
        for (_, licenses), sample in zip(rows, samples)
    ]
    assert all(detected <= expected for detected, expected in pairs)
    assert sum(detected == expected for detected, expected in pairs) >= 0.98 * len(
        pairs
    )


def test_detects_notice_at_end_of_long_text(spark, model):
    docs_df = documents(spark, [f"{LONG_TEXT} Released under the MIT License."])
    assert scan_licenses(docs_df, model).first().license == "mit"


def test_handles_edge_case_rows(spark):
    result = scan_licenses(
        make_edge_case_documents(spark),
        fit_license_model(make_edge_case_documents(spark)),
    )
    assert_preserves_columns(result, "license")
    assert values(result, "license", "licenses") == [("unknown", [])] * len(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).collect() == []
