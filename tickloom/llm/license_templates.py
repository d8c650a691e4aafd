"""Templates for the published texts and notices of common licences, in the markup of `token_automata.py`."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies the licence `label`. `form` is `mention`, `notice` or `text` (the full text)."""

    label: str
    form: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return '<<var;match="{}">>'.format("|".join(alternatives))


_LICENSE = _one_of("license", "licence")
_LICENSED_UNDER = (
    _one_of("licensed", "licenced", "released", "distributed", "available", "published")
    + " under"
)
_LICENSED_UNDER_THE = f"{_LICENSED_UNDER} {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
_COPYRIGHT_HOLDER = '<<var;name="holder";words="1-12">>'
_VERSION = _optional(_one_of("1.0", "2.0", "2.5", "3.0", "4.0"))
_VERSION_TWO = _one_of("Version 2.0", "v. 2.0", "v2.0", "2.0")

MENTION_TEMPLATES = (
    LicenseTemplate("cc-by", "mention", "CC BY"),
    LicenseTemplate("gpl", "mention", "General Public License"),
    LicenseTemplate("reserved", "mention", "All rights reserved"),
)

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be included in
all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}.
IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
Permission to use, copy, modify, {_one_of("and", "and/or")} distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{_optional("1.")} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_COPYRIGHT_HOLDER}
BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

FULL_TEXT_TEMPLATES = (
    LicenseTemplate("mit", "text", _MIT),
    LicenseTemplate("isc", "text", _ISC),
    LicenseTemplate("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)


def _build_gnu_notice(label: str, license_name: str, version: str) -> LicenseTemplate:
    publisher = _optional(
        f"as published by the Free Software Foundation {_optional('either')}"
    )
    version_pattern = _one_of(f"version {version}", f"v{version}")
    terms = _optional("the terms of")
    return LicenseTemplate(
        label,
        "notice",
        f"under {terms} the GNU {license_name} {_LICENSE} {publisher} {version_pattern}",
    )


def _build_creative_commons_notice(
    abbreviation: str, license_name: str
) -> LicenseTemplate:
    name_pattern = _one_of(
        f"CC BY-{abbreviation}", f"Creative Commons Attribution-{license_name}"
    )
    return LicenseTemplate(
        f"cc-by-{abbreviation.lower()}",
        "notice",
        f"{_LICENSED_UNDER_THE} {name_pattern} {_VERSION}",
    )


NOTICE_TEMPLATES = (
    LicenseTemplate("mit", "notice", f"{_LICENSED_UNDER_THE} MIT {_LICENSE}"),
    LicenseTemplate(
        "apache-2.0",
        "notice",
        f"{_LICENSED_UNDER_THE} Apache {_optional(_LICENSE)} {_VERSION_TWO}",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "notice",
        f"subject to the terms of the Mozilla Public {_LICENSE} {_VERSION_TWO}",
    ),
    LicenseTemplate(
        "unlicense",
        "notice",
        "free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "cc0-1.0",
        "notice",
        f"{_LICENSED_UNDER_THE} {_optional('Creative Commons')} CC0 {_VERSION}",
    ),
    _build_gnu_notice("gpl-2.0", "General Public", "2"),
    _build_gnu_notice("gpl-3.0", "General Public", "3"),
    _build_gnu_notice("lgpl-2.1", "Lesser General Public", "2.1"),
    _build_gnu_notice("lgpl-3.0", "Lesser General Public", "3"),
    _build_gnu_notice("agpl-3.0", "Affero General Public", "3"),
    _build_creative_commons_notice("SA", "ShareAlike"),
    _build_creative_commons_notice("ND", "NoDerivatives"),
    _build_creative_commons_notice("NC", "NonCommercial"),
    _build_creative_commons_notice("NC-SA", "NonCommercial-ShareAlike"),
    _build_creative_commons_notice("NC-ND", "NonCommercial-NoDerivatives"),
)

TEMPLATES = (*MENTION_TEMPLATES, *NOTICE_TEMPLATES, *FULL_TEXT_TEMPLATES)
