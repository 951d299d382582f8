"""Text templates for detecting common public licences."""

from __future__ import annotations

import itertools

# Licence names as they appear in prose, by licence family.
LICENSE_NAMES = {
    "agpl": [
        "GNU Affero General Public License",
        "Affero GPL",
        "GNU AGPL",
        "AGPL",
        "AGPLv3",
    ],
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache Software License",
    ],
    "bsd": [
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-style License",
    ],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "Lesser GPL",
        "GNU LGPL",
        "LGPL",
        "LGPLv3",
    ],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"],
}

# Creative Commons licence codes by family, the long forms of each term, and licence versions.
CREATIVE_COMMONS = {
    "cc-by": ["BY"],
    "cc-by-nc": ["BY-NC", "BY-NC-ND", "BY-NC-SA"],
    "cc-by-nd": ["BY-ND"],
    "cc-by-sa": ["BY-SA"],
}
CC_TERMS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives"],
    "SA": ["ShareAlike", "Share Alike"],
}
CC_VERSIONS = ["", "2.0", "3.0", "4.0"]

# Families that allow commercial use but have a similarly named non-commercial variant, and the
# words that identify that variant.
COMMERCIAL_CC_FAMILIES = {"cc-by", "cc-by-nd", "cc-by-sa"}
NON_COMMERCIAL_WORDS = {"nc", "non", "noncommercial"}

# Words that negate the licence mention that follows. "t" is the last token of "isn't".
NEGATIONS = {"longer", "neither", "never", "nor", "not", "t"}

# Phrases that precede the licence name in a licence notice.
LEAD_IN_PHRASES = [
    "available under",
    "covered by",
    "distributed under",
    "licensed under",
    "published under",
    "released under",
    "subject to the terms of",
    "under the terms of",
]

# SPDX short identifiers.
SPDX_IDENTIFIERS = {
    "agpl": ["AGPL-3.0"],
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "gpl": ["GPL-2.0", "GPL-3.0"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Standard clauses that identify a licence without naming it.
CLAUSES = {
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Proprietary and confidential",
    ],
    "public-domain": [
        "Dedicated to the public domain",
        "Released into the public domain",
        "This is free and unencumbered software released into the public domain",
    ],
}


def standard_templates() -> list[tuple[str, str]]:
    """Return distinct ``(family, template)`` pairs for all licence names, SPDX tags and clauses.

    Names are included in both US and British spelling.
    """
    templates = []
    for family, texts in [*LICENSE_NAMES.items(), *CLAUSES.items()]:
        british_spellings = [text.replace("License", "Licence") for text in texts]
        templates += [(family, text) for text in texts + british_spellings]
    for family, identifiers in SPDX_IDENTIFIERS.items():
        tags = itertools.product(["SPDX-License-Identifier:", "License:"], identifiers)
        templates += [(family, " ".join(tag)) for tag in tags]
    for family, codes in CREATIVE_COMMONS.items():
        for code in codes:
            long_forms = map(
                "-".join, itertools.product(*map(CC_TERMS.get, code.split("-")))
            )
            names = [
                f"CC {code}",
                *(f"Creative Commons {terms}" for terms in long_forms),
            ]
            templates += [
                (family, f"{name} {version}")
                for name in names
                for version in CC_VERSIONS
            ]
    return list(dict.fromkeys(templates))
