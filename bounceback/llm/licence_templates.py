"""Default templates for licence scanning. Licences are named by their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a licence: its full text, title, standard header or a one-line notice.

    A matching passage must contain the ``required`` phrases, which distinguish the licence from related ones. For a
    ``verbatim`` template it must contain the template text and nothing else. A document that contains any ``unless``
    phrase does not get this licence as its primary licence.
    """

    licence: str
    text: str
    required: tuple[str, ...] = ()
    verbatim: bool = False
    unless: tuple[str, ...] = ()


# The GNU licences: name, version and the date in the title.
_GNU_LICENCES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
}
# Licence names as they appear in one-line notices.
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    **{
        f"BSD-{clauses}-Clause": [f"the BSD {clauses}-Clause License"]
        for clauses in (2, 3, 4)
    },
    **{
        f"MPL-{version}": [f"the Mozilla Public License, Version {version}"]
        for version in ("1.1", "2.0")
    },
    **{
        licence: [f"the {name}, version {version}"]
        for licence, (name, version, _) in _GNU_LICENCES.items()
    },
    "CC0-1.0": ["CC0 1.0"],
}
# The Creative Commons licences: the abbreviation and full name of their conditions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENCE_NAMES |= {
    f"CC-{code}-4.0": [
        f"CC {code} 4.0",
        f"a Creative Commons {full_name} 4.0 International License",
    ]
    for code, full_name in _CREATIVE_COMMONS.items()
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")
# Phrases that indicate a licence grant, which overrides an "all rights reserved" statement in the same text.
_GRANT_PHRASES = (
    "hereby granted",
    "is granted",
    "are permitted",
    "is permitted",
    "licensed under",
    "released under",
    "this license",
    "the license",
    "public license",
    "license identifier",
)

# The public texts of short licences, and the standard headers of long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{more_clauses}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_GNU_DOCUMENT_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the
{name}, Version {version} or any later version published by the Free Software Foundation; with no Invariant Sections,
no Front-Cover Texts, and no Back-Cover Texts."""

_OLD_MPL_HEADER = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _gnu_templates(licence: str, name: str, version: str, date: str) -> list[Template]:
    header = _GNU_DOCUMENT_HEADER if licence.startswith("GFDL") else _GNU_HEADER
    work = "library" if licence.startswith("LGPL") else "program"
    required = (name, f"version {version}")
    return [
        Template(licence, f"{name} Version {version}, {date}", required),
        Template(
            licence, header.format(work=work, name=name, version=version), required
        ),
        *(_spdx_template(licence, suffix) for suffix in ("-only", "-or-later")),
    ]


def _spdx_template(licence: str, suffix: str = "") -> Template:
    return Template(
        licence, f"SPDX-License-Identifier: {licence}{suffix}", verbatim=True
    )


def _title_template(licence: str, name: str, text_format: str = "{}") -> Template:
    return Template(
        licence,
        text_format.format(name),
        (name.removeprefix("the ").removeprefix("a "),),
    )


TEMPLATES = (
    *(
        _title_template(licence, name, prefix + " {}.")
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *map(_spdx_template, _LICENCE_NAMES),
    *(
        template
        for licence, details in _GNU_LICENCES.items()
        for template in _gnu_templates(licence, *details)
    ),
    *(
        _title_template(
            f"CC-{code}-4.0",
            f"Creative Commons {full_name} 4.0",
            "{} International Public License",
        )
        for code, full_name in _CREATIVE_COMMONS.items()
    ),
    _title_template("CC0-1.0", "CC0 1.0", "Creative Commons Legal Code {} Universal"),
    _title_template("Apache-2.0", "Apache License Version 2.0", "{}, January 2004"),
    _title_template("MPL-1.1", "Mozilla Public License Version 1.1"),
    _title_template("MPL-2.0", "Mozilla Public License Version 2.0"),
    Template(
        "LicenseRef-All-Rights-Reserved",
        "All rights reserved.",
        ("all rights reserved",),
        unless=_GRANT_PHRASES,
    ),
    Template("MIT", _MIT, ("without restriction", "notice shall be included")),
    Template("ISC", _ISC, ("with or without fee", "notice appear in all copies")),
    Template(
        "BSD-2-Clause", _BSD.format(more_clauses=""), ("must retain", "must reproduce")
    ),
    Template(
        "BSD-3-Clause",
        _BSD.format(more_clauses=f"3. {_NO_ENDORSEMENT}"),
        ("must reproduce", "to endorse"),
    ),
    Template(
        "BSD-4-Clause",
        _BSD.format(more_clauses=f"3. {_ADVERTISING}\n4. {_NO_ENDORSEMENT}"),
        ("advertising materials", "to endorse"),
    ),
    Template("Apache-2.0", _APACHE_HEADER, ("Apache License", "Version 2.0")),
    Template("MPL-1.1", _OLD_MPL_HEADER, ("Mozilla Public License Version 1.1",)),
    Template("MPL-2.0", _MPL_HEADER, ("Mozilla Public License Version 2.0",)),
)
