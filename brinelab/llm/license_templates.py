"""Text templates for common licences and their notices, by SPDX identifier."""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence id and its template text.

    A matching window must contain every term in ``name``, since it could otherwise end just before a different name.
    """

    license: str
    wording: str
    name: str = ""


PROPRIETARY = "LicenseRef-Proprietary"

# Names used for each licence in notices.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": [
        "CC0 1.0",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
}
NOTICES = [
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the terms of the {}",
]
# Alternative spellings, each used as a standalone template.
ALIASES = {
    "MIT": [
        "MIT licensed",
        "Licensed under MIT",
        "Released under MIT",
        "Distributed under MIT",
    ],
    "ISC": [
        "ISC licensed",
        "Licensed under ISC",
        "Released under ISC",
        "Distributed under ISC",
    ],
    "Apache-2.0": [
        "Apache License v2.0",
        "Apache License v2",
        "Apache 2 License",
        "under Apache 2.0",
    ],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause", "Modified BSD License"],
    "MPL-2.0": [
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License v2.0",
        "Mozilla Public License v 2.0",
    ],
    "EPL-2.0": [
        "EPL 2.0",
        *(
            f"Eclipse Public License {version}"
            for version in ("v2.0", "v 2.0", "version 2.0")
        ),
    ],
}

CC_LICENSES = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}
CC_TITLES = ["{} 4.0 International", "Creative Commons {} 4.0"]
CC_OPENING = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this Creative Commons {} 4.0 International Public License ("Public License")."""

# Name variant, version and publication date of each GNU licence.
GNU_LICENSES = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
GNU_TITLE = "GNU {0} Public License Version {1}, {2}"
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option)
any later version."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. The software is provided "as is", without warranty of any kind, express or implied, including
but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the author be liable for
any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with
the use or performance of this software."""
APACHE_FOUNDATION_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
ECLIPSE_HEADER = """This program and the accompanying materials are made available under the terms of the Eclipse
Public License 2.0 which is available at"""
ECLIPSE_OPENING = """Eclipse Public License - v 2.0. The accompanying program is provided under the terms of this
Eclipse Public License ("Agreement"). Any use, reproduction or distribution of the program constitutes recipient's
acceptance of this agreement."""


def load_license_text(spdx: str) -> str:
    """Load the published text of a long licence from the package resources."""
    return (files("brinelab.llm") / "license_texts" / f"{spdx}.txt").read_text(
        encoding="utf-8"
    )


def _build_gnu_templates(
    spdx: str, variant: str, version: str, date: str
) -> list[LicenseTemplate]:
    """Build templates for a GNU licence's full text, header, title and aliases."""
    (acronym, spdx_version), title = spdx.split("-"), GNU_TITLE.format(
        variant, version, date
    )
    versions = sorted(
        {
            f"{prefix}{digits}"
            for prefix in ("", "v", "version ")
            for digits in (version, spdx_version)
        }
    )
    aliases = [
        f"{name} {suffix}"
        for name in (acronym, f"GNU {variant} Public License")
        for suffix in versions
    ]
    if spdx == "AGPL-3.0":
        # The AGPL differs from the GPL in only a few paragraphs, so it would match the GPL without its own template.
        text = load_license_text("GPL-3.0").replace(GNU_LICENSES["GPL-3.0"][2], date)
        text = text.replace("GNU General", f"GNU {variant}").replace(
            "GNU GENERAL", f"GNU {variant}"
        )
    else:
        text = load_license_text(spdx)
    return [
        *(
            LicenseTemplate(spdx, wording, f"GNU {variant} {version}")
            for wording in (text, GNU_HEADER.format(variant, version))
        ),
        *(
            LicenseTemplate(spdx, name, name)
            for name in (title, f"{acronym}v{version}", *aliases)
        ),
    ]


SPDX_TAGS = [
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}-{suffix}")
        for spdx in GNU_LICENSES
        for suffix in ("only", "or-later")
    ),
]
TEMPLATES = (
    *(
        (spdx, notice.format(name), name)
        for spdx, names in NAMES.items()
        for name in names
        for notice in NOTICES
    ),
    *((spdx, name, name) for spdx, names in ALIASES.items() for name in names),
    *((spdx, tag, tag) for spdx, tag in SPDX_TAGS),
    *(
        template
        for spdx, parts in GNU_LICENSES.items()
        for template in _build_gnu_templates(spdx, *parts)
    ),
    *(
        (spdx, title.format(kind), title.format(kind))
        for spdx, kind in CC_LICENSES.items()
        for title in CC_TITLES
    ),
    *(
        (spdx, CC_OPENING.format(kind), f"{kind} 4.0")
        for spdx, kind in CC_LICENSES.items()
    ),
    *((spdx, load_license_text(spdx)) for spdx in ("Apache-2.0", "CC0-1.0", "MPL-2.0")),
    # Include older versions so they aren't misclassified as their successors.
    *((spdx, load_license_text(spdx)) for spdx in ("GPL-1.0", "LGPL-2.0", "MPL-1.1")),
    ("BSD-2-Clause", f"{BSD_TERMS} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_TERMS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}", "endorse"),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_TERMS}"),
    ("ISC", ISC_GRANT),
    ("ISC", f"{ISC_GRANT} {ISC_DISCLAIMER}"),
    ("Apache-2.0", APACHE_HEADER, "Apache 2.0"),
    ("Apache-2.0", APACHE_FOUNDATION_HEADER, "Apache 2.0"),
    ("MPL-2.0", MOZILLA_HEADER, "Mozilla 2.0"),
    ("EPL-2.0", ECLIPSE_HEADER, "Eclipse 2.0"),
    ("EPL-2.0", ECLIPSE_OPENING, "Eclipse 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    (PROPRIETARY, "All rights reserved.", "rights reserved"),
    (PROPRIETARY, "Copyright (c) All rights reserved.", "rights reserved"),
)
