"""Supported licence families and labelled training examples for the licence scanner."""

from collections.abc import Iterator
from itertools import product

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Names and aliases of each family, including SPDX identifiers.
LICENSE_NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3 license",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "CC BY-ND",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
        "CC BY-SA",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2 license",
        "GPLv3 license",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": (
        "MIT License",
        "MIT Licence",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
        "Expat License",
    ),
    "MPL": (
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "MPL-1.1",
        "MPL-2.0",
    ),
    "public-domain": (
        "CC0 1.0",
        "Creative Commons Zero",
        "Public Domain Dedication",
        "The Unlicense",
    ),
}

# Sentences taken from published licence notices.
LICENSE_NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain.",
        "Dedicated to the public domain.",
    ),
}

# Format strings for citing a licence by name and for adding context around a notice.
CITATION_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}, version 2 or later.",
    "This work is licensed under a {} 4.0 International License.",
    "Text is available under the {} 3.0; additional terms may apply.",
    "Use of this source code is governed by the {}, which can be found in the LICENSE file.",
    "Copyright (c) 2019 The Authors. All rights reserved. Published under the {}.",
    "SPDX-License-Identifier: {}",
    "You may copy and share this page as set out in the {}.",
    "Except where otherwise noted, content on this site is provided under {}.",
    "Image credit: the photographer ({}).",
    "The project has used the {} since its first release.",
    "You should have received a copy of the {} along with this program.",
    "Contributions are accepted on the terms of the {}.",
)
CONTEXT_TEMPLATES = (
    "{}",
    "Copyright (c) 2021 The Authors. {}",
    "{} See the terms of use.",
    "2020 The Company Ltd. {}",
)

# Synthetic negatives: terms that can be cited like a licence, and prose that shares vocabulary with the notices.
NON_LICENSE_TERMS = (
    "house rules",
    "local law",
    "Municipal Trading License",
    "agreement between the parties",
    "same terms",
)
HARD_NEGATIVES = (
    "They studied at MIT and then wrote software for a public library.",
    "The Apache helicopter landed at 2.0 metres per second.",
    "We moved the site from Apache to another server, version 2.",
    "You need a driving license and a copy of the form.",
    "The general public may use the library free of charge.",
    "All the seats were reserved, and the rights to the film were sold.",
    "The House of Commons released a creative report on the public sector.",
    "A gnu is no lesser animal than a zebra.",
    "Send the file by mail and cc the publisher.",
    "The permission of the owner is required for any use of the building.",
    "The source of the river is subject to the following conditions.",
    "The domain was not in the list, so the code returned zero.",
    "The foundation published a notice about the program in writing.",
    "The restaurant lost its license and was placed under new management.",
    "The prisoners were released under the terms of the treaty.",
    "Food was distributed free of charge to any person in need.",
    "Human rights are reserved for no one and granted to all.",
    "The general published a second version of the memoir in 2019.",
    "Mozilla released version 3.0 of its browser to the public.",
    "Redistribution of wealth takes many forms, with or without a tax.",
    "Unauthorized parking is strictly prohibited on the commons.",
    "Twins share much and look alike.",
    "Creative work needs dedication and a public.",
    "Derivatives are traded in binary forms on the exchange.",
    "An expat needs a work permit and a copy of the contract.",
    "The company keeps its proprietary blend of spices in the cellar.",
    "No part of the city may be entered without a written notice.",
    "The authors thank the library for the documentation and the files.",
    "A licensed electrician must check that the conditions are met.",
)

_WORDS_PER_LINE = 10


def iter_templates() -> Iterator[tuple[str, str]]:
    """Yield ``(family, text)`` for every name and notice used to confirm a licence."""
    for texts_by_family in (LICENSE_NAMES, LICENSE_NOTICES):
        yield from (
            (family, text)
            for family, texts in texts_by_family.items()
            for text in texts
        )


def iter_training_examples() -> Iterator[tuple[str, str, bool]]:
    """Yield ``(family, text, is_held_out)`` for about a thousand citations, notices, fragments and hard negatives.

    Every third citation template and hard negative is held out for calibration along with all its variants, so no
    phrasing leaks from the training set into the calibration set.
    """
    for family, names in {**LICENSE_NAMES, UNKNOWN: NON_LICENSE_TERMS}.items():
        for citation, name in product(CITATION_TEMPLATES, names):
            is_proprietary = family == UNKNOWN and "All rights reserved" in citation
            yield PROPRIETARY if is_proprietary else family, citation.format(
                name
            ), citation in CITATION_TEMPLATES[2::3]
    for family, notices in {**LICENSE_NOTICES, UNKNOWN: HARD_NEGATIVES}.items():
        other_notices = " ".join(
            text
            for other_family, texts in LICENSE_NOTICES.items()
            if other_family != family
            for text in texts
        )
        for notice in notices:
            words = notice.split()
            lines = (
                " ".join(words[start : start + _WORDS_PER_LINE])
                for start in range(0, len(words) - _WORDS_PER_LINE, 3)
            )
            variants = [
                *(context.format(notice) for context in CONTEXT_TEMPLATES),
                *(line for line in lines if line not in other_notices),
            ]
            yield from (
                (family, text, notice in HARD_NEGATIVES[2::3]) for text in variants
            )
