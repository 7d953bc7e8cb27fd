"""Text templates for common licences and their notices, keyed by SPDX identifier."""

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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""


def _short_notices(*names: str) -> tuple[str, ...]:
    """Return the common one-line notices for each of the given licence names."""
    return tuple(
        f"{prefix} under {name}"
        for name in names
        for prefix in ("Licensed", "Released", "This work is licensed")
    )


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return _GNU_HEADER.format(name, version), *_short_notices(
        f"the GNU {name}, version {version}"
    )


_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_LICENSE_TEXTS = {
    "AGPL-3.0": _gnu_templates("Affero General Public License", "3"),
    "Apache-2.0": (_APACHE_HEADER, *_short_notices("the Apache License, Version 2.0")),
    "BSD-2-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        *_short_notices("the BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
        _BSD_NO_ENDORSEMENT,
        *_short_notices("the BSD 3-Clause License"),
    ),
    **{
        f"CC-{code}-4.0": _short_notices(
            f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
        )
        for code, name in _CREATIVE_COMMONS_TERMS.items()
    },
    "GPL-2.0": _gnu_templates("General Public License", "2"),
    "GPL-3.0": _gnu_templates("General Public License", "3"),
    "ISC": (_ISC_GRANT, *_short_notices("the ISC License")),
    "LGPL-2.1": _gnu_templates("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General Public License", "3"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (
        f"{_MIT_GRANT} {_MIT_TERMS}",
        _MIT_GRANT,
        *_short_notices("the MIT License"),
    ),
    "MPL-2.0": (
        _MPL_HEADER,
        *_short_notices("the Mozilla Public License, Version 2.0"),
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = {
    name: (*texts, f"SPDX-License-Identifier: {name}")
    for name, texts in _LICENSE_TEXTS.items()
}
