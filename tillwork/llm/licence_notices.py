"""Standard licence notice text used as training data for the licence classifier.

Square brackets mark the words that distinguish a notice from those of all other licences.
"""

from __future__ import annotations


def _build_gnu_notices(name: str, short_name: str) -> tuple[str, ...]:
    return (
        f"Licensed under the [GNU {name}] License",
        f"Released under the [{short_name}] license",
        f"SPDX-License-Identifier: [{short_name}]",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the [GNU {name}] License as published by the Free Software Foundation",
        f"You should have received a copy of the [GNU {name}] License along with this program",
    )


def _build_creative_commons_notices(name: str, short_name: str) -> tuple[str, ...]:
    return (
        f"Licensed under [CC {short_name}] 4.0",
        f"This work is licensed under a [Creative Commons {name}] 4.0 International License",
        f"Available under the [Creative Commons {name}] License",
        f"SPDX-License-Identifier: [CC-{short_name}]-4.0",
        f"https://[creativecommons.org/licenses/{short_name.lower()}]/4.0/",
    )


# Maps each licence family to its short notices and the most distinctive sentences of its text.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Licensed under the [MIT] License",
        "SPDX-License-Identifier: [MIT]",
        "[Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software] and associated documentation files",
        "The above copyright notice and this permission notice shall be included in [all copies or"
        " substantial portions] of the Software",
    ),
    "Apache": (
        "Licensed under the [Apache] License, Version 2.0",
        "Released under the [Apache] 2.0 license",
        "SPDX-License-Identifier: [Apache]-2.0",
        "You may obtain a copy of the License at http://www.[apache].org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Licensed under the [BSD] License",
        "Licensed under the [BSD] 3-Clause License",
        "SPDX-License-Identifier: [BSD]-3-Clause",
        "Use of this source code is governed by a [BSD]-style license",
        "[Redistribution and use in source and binary forms], with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Licensed under the [ISC] License",
        "SPDX-License-Identifier: [ISC]",
        "Permission to use, copy, modify, and/or distribute this software [for any purpose with or"
        " without fee] is hereby granted",
    ),
    "MPL": (
        "Licensed under the [Mozilla Public] License",
        "SPDX-License-Identifier: [MPL]-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. 2.0",
    ),
    "GPL": _build_gnu_notices("General Public", "GPL"),
    "LGPL": _build_gnu_notices("Lesser General Public", "LGPL"),
    "AGPL": _build_gnu_notices("Affero General Public", "AGPL"),
    "CC-BY": _build_creative_commons_notices("Attribution", "BY"),
    "CC-BY-SA": _build_creative_commons_notices("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND": _build_creative_commons_notices("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC": (
        *_build_creative_commons_notices("Attribution-NonCommercial", "BY-NC"),
        *_build_creative_commons_notices(
            "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
        ),
        *_build_creative_commons_notices(
            "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
        ),
    ),
    "public-domain": (
        "[CC0] 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: [CC0]-1.0",
        "This work is [dedicated to the public domain]",
        "This is free and unencumbered software [released into the public domain]",
    ),
    "proprietary": (
        "[All rights reserved]",
        "[Proprietary and confidential]",
        "[Unauthorized copying] of this file, via any medium, is strictly prohibited",
        "[No part of this publication may be reproduced] without the prior written permission of"
        " the publisher",
    ),
}

# Maps spelling variants to the canonical spelling used in the notices.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "non-commercial": "noncommercial",
    "non commercial": "noncommercial",
    "share-alike": "sharealike",
    "share alike": "sharealike",
    "no derivative works": "noderivatives",
    "no derivatives": "noderivatives",
    "noderivs": "noderivatives",
}

# Notice templates for licences outside the families above, to be filled in with a synthetic name.
UNKNOWN_LICENCE_NOTICES = (
    "Licensed under the [{}] License",
    "Licensed under the [{}] License, Version 2.0",
    "Licensed under the [{} Public] License",
    "Licensed under the [{} General Public] License",
    "Licensed under the [{} Software] License",
    "Licensed under the [{} Source] License",
    "Licensed under the [GNU {}] License",
    "Licensed under the [{}]",
    "Licensed under [{}] 4.0",
    "Licensed under the terms of the [{}] License",
    "SPDX-License-Identifier: [{}]",
    "SPDX-License-Identifier: [{}]-1.0",
    "SPDX-License-Identifier: [{}]-2.0",
    "This Source Code Form is subject to the terms of the [{} Public] License, v. 2.0",
    "Use of this source code is governed by the [{}] license",
)

# Sentences that resemble a notice but do not declare a licence.
HARD_NEGATIVES = (
    "You need a license to drive on a public road",
    "The pub is licensed to sell wine and beer",
    "The prisoner was released under the terms of the treaty",
    "She studied software at MIT",
    "The Apache helicopter, version 2.0, is under review",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and all rights are explained below",
    "The House of Commons found a creative solution",
    "Permission to land was granted",
    "This program is free to watch",
    "See the license file for details",
)

# Alternative prefixes for notices that start with "Licensed", and common notice suffixes.
NOTICE_PREFIXES = (
    "Released",
    "Distributed",
    "Published",
    "Available",
    "This work is licensed",
    "This project is licensed",
    "This software is released",
)
NOTICE_SUFFIXES = (
    ", version 2",
    ", version 3",
    " 3.0 or later",
    "; see the LICENSE file for details",
)
