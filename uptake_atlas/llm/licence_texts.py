"""Labelled paragraphs used to train the licence classifier and, as templates, to confirm its predictions."""

from __future__ import annotations

UNKNOWN = "unknown"

# Common names and SPDX identifiers for each licence family.
LICENCE_NAMES = {
    "mit": ("the MIT License", "the MIT Licence", "MIT", "the Expat License"),
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "Apache-2.0",
        "the Apache Software License",
    ),
    "bsd": (
        "the BSD License",
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "a BSD-style license",
    ),
    "isc": ("the ISC License", "ISC"),
    "mpl": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "the GNU Lesser General Public License, version 3",
        "the GNU LGPL",
        "LGPL-2.1-only",
        "LGPL-3.0-or-later",
    ),
    "agpl": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPL-3.0-or-later",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC-BY-3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC-BY-NC-3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "CC0-1.0",
        "the Unlicense",
        "a public domain dedication",
    ),
    UNKNOWN: (
        "the Eclipse Public License 2.0",
        "the Open Government Licence v3.0",
        "the Boost Software License, Version 1.0",
        "the SIL Open Font License",
        "the Artistic License",
        "a separate agreement",
    ),
}

# Format strings for common licence statements.
PHRASINGS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Standard notices that licence publishers ask authors to include in a work.
NOTICES = {
    "mit": (
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
    ),
    "apache": (
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            f"GNU {name} Public License",
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            f" GNU {name} Public License as published by the Free Software Foundation, either version 3 of the"
            " License, or (at your option) any later version.",
        )
        for family, name in (
            ("gpl", "General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        )
    },
    "public-domain": (
        "This work is in the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the owner. All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced or transmitted in any form or by any means without the prior"
        " written permission of the publisher.",
    ),
    # Hard negatives: sentences that use licence vocabulary but are not notices.
    UNKNOWN: (
        "You need a driving license to hire a car, and the bar is licensed to sell wine.",
        "The prisoner was released under strict conditions.",
        "She studied at MIT and wrote her thesis on the Apache language.",
        "The Apache web server runs on BSD and on GNU systems.",
        "Version 2.0 was released to the general public free of charge.",
        "All seats are reserved, and all members have equal rights.",
        "The source code of this software is available on request.",
        "Send a copy by e-mail and cc the international office in NC.",
        "Mozilla published a creative report on the commons.",
        "The domain is public, but this work is confidential.",
    ),
}

FAMILIES = [family for family in {**LICENCE_NAMES, **NOTICES} if family != UNKNOWN]


def labelled_paragraphs() -> list[tuple[str, str]]:
    """Return ``(family, paragraph)`` pairs for every notice and every combination of licence name and phrasing."""
    statements = [
        (family, phrasing.format(name))
        for family in LICENCE_NAMES
        for name in LICENCE_NAMES[family]
        for phrasing in PHRASINGS
    ]
    return [
        *((family, notice) for family in NOTICES for notice in NOTICES[family]),
        *statements,
    ]
