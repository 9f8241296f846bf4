"""Texts and notices of common public licences, keyed by SPDX identifier."""

from __future__ import annotations

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each licence in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": [
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
}
# Creative Commons licence variants, mapped from abbreviation to full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Common prefixes of one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""
_UNLICENSE_OPENING = (
    """This is free and unencumbered software released into the public domain."""
)
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

# Full licence texts, and excerpts that identify a longer text or its standard header.
_LICENSE_TEXTS = {
    "AGPL-3.0": [_GNU_HEADER.format("Affero General", "3")],
    "Apache-2.0": [_APACHE_HEADER],
    "BSD-2-Clause": [f"{_BSD_GRANT} {_BSD_DISCLAIMER}", _BSD_GRANT],
    "BSD-3-Clause": [
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    ],
    "GPL-2.0": [_GNU_HEADER.format("General", "2")],
    "GPL-3.0": [_GNU_HEADER.format("General", "3")],
    "ISC": [_ISC_GRANT],
    "LGPL-2.1": [_GNU_HEADER.format("Lesser General", "2.1")],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser General", "3")],
    "MIT": [f"{_MIT_GRANT} {_MIT_TERMS}", _MIT_GRANT],
    "MPL-2.0": [_MOZILLA_HEADER],
    "Unlicense": [_UNLICENSE_OPENING],
    RIGHTS_RESERVED: ["All rights reserved."],
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (licence id, template) pairs covering licence texts, SPDX tags and one-line notices."""
    cc_names = {
        f"CC-{abbrev}-4.0": [
            f"CC {abbrev} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
        for abbrev, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    }
    names_by_id = _LICENSE_NAMES | cc_names
    aliases = [
        (license_id, name)
        for license_id, names in names_by_id.items()
        for name in names
    ]
    return [
        *(
            (license_id, text)
            for license_id, texts in _LICENSE_TEXTS.items()
            for text in texts
        ),
        *(
            (license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in names_by_id
        ),
        *(
            (license_id, f"{prefix} {name}")
            for license_id, name in aliases
            for prefix in _NOTICE_PREFIXES
        ),
    ]
