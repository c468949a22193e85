"""Licence notices as projects state them: bare names, short notices, identifiers and whole texts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its text, and the phrase it can't do without.

    ``certainty`` is the score of the complete notice. The key phrase doesn't count where one of
    the words ``not_after`` stands right before it.
    """

    label: str
    text: str
    key_phrase: str
    base: bool = False
    certainty: float = 1.0
    not_after: tuple[str, ...] = ()


#: Words that turn the General Public License into another one.
OTHER_GPL = ("lesser", "library", "affero")

NAMES = (
    Template("mit", "mit license", "mit license", base=True, certainty=0.5),
    Template("apache", "apache license", "apache license", base=True, certainty=0.5),
    Template("gpl", "general public license", "general public license", base=True, certainty=0.5),
)

SHORT_NOTICES = (
    Template("mit", "released under the MIT License", "under the MIT License"),
    Template("apache-2.0", "licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    Template("cc-by", "licensed under CC BY 4.0", "under CC BY 4.0"),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", "under CC BY-NC"),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", "under CC BY-SA"),
    Template("mpl-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License"),
)

#: Versions of the GNU licences: label, name, version, and words that may not stand before the name.
GNU_VERSIONS = (
    ("gpl-2.0", "General Public License", "2", OTHER_GPL),
    ("gpl-3.0", "General Public License", "3", OTHER_GPL),
    ("lgpl-2.1", "Lesser General Public License", "2.1", ()),
    ("lgpl-3.0", "Lesser General Public License", "3", ()),
    ("agpl-3.0", "Affero General Public License", "3", ()),
)

GNU_NOTICES = tuple(
    Template(label, text, key, not_after=others)
    for label, name, version, others in GNU_VERSIONS
    for text, key in (
        (f"licensed under the GNU {name} version {version}", f"{name} version {version}"),
        (f"licensed under the GNU {name} v{version}", f"{name} v{version}"),
        (f"version {version} of the GNU {name}", f"version {version} of the GNU {name}"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} as published by the Free Software Foundation, either version {version} of the License, "
            "or (at your option) any later version.",
            f"{name} as published by the Free Software Foundation, either version {version} of the License",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} as published by the Free Software Foundation, version {version}",
            f"{name} as published by the Free Software Foundation, version {version}",
        ),
    )
)

#: SPDX identifiers and their labels; endings such as "-only" and "-or-later" may follow.
SPDX = {
    "MIT": "mit",
    "Apache-2.0": "apache-2.0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3.0",
    "AGPL-3.0": "agpl-3.0",
    "MPL-2.0": "mpl-2.0",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc",
    "CC-BY-SA-4.0": "cc-by-sa",
}

IDENTIFIERS = tuple(
    Template(label, f"SPDX-License-Identifier: {name}", f"SPDX-License-Identifier: {name}") for name, label in SPDX.items()
)

#: The warranty paragraph that the MIT text ends with.
_MIT_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

#: The warranty paragraph that BSD texts end with.
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

WHOLE_TEXTS = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. " + _MIT_WARRANTY,
        "to deal in the Software without restriction",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. " + _BSD_WARRANTY,
        "Redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License, Version 2.0",
    ),
)

TEMPLATES = (*NAMES, *SHORT_NOTICES, *GNU_NOTICES, *IDENTIFIERS, *WHOLE_TEXTS)
