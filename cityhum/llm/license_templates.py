"""Text templates for detecting common licences by their titles, standard notices and operative clauses."""

# Identifiers for a notice that grants no rights, and for a grant or licence file that matches no template.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNRECOGNISED = "NOASSERTION"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {endorsement} This software is provided by the copyright holders and contributors "as is" and any express
or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the Software
or the use or other dealings in the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# GNU licences as (SPDX identifier, name, version, date).
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

# Creative Commons licences: a version-to-scope mapping, and (code, name) pairs.
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Format strings for common one-sentence licence statements.
_STATEMENTS = (
    "{}",
    "Licensed under {}",
    "This work is licensed under {}",
    "Released under {}",
    "Distributed under {}",
)


def license_templates() -> list[tuple[str, str]]:
    """Return (SPDX identifier, template text) pairs."""
    aliases_by_id = {
        "MIT": ["the MIT License"],
        "Apache-2.0": ["the Apache License, Version 2.0"],
        "BSD-2-Clause": ["the BSD 2-Clause License"],
        "BSD-3-Clause": ["the BSD 3-Clause License"],
        "ISC": ["the ISC License"],
        "EPL-1.0": ["the Eclipse Public License v1.0"],
        "EPL-2.0": ["the Eclipse Public License v2.0"],
        "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
        "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
        "MPL-1.1": ["the Mozilla Public License Version 1.1"],
        "MPL-2.0": ["the Mozilla Public License Version 2.0"],
        "CC0-1.0": ["CC0 1.0 Universal"],
    }
    templates = [
        ("MIT", _MIT),
        ("MIT", f"{_MIT} {_MIT_CONDITIONS}"),
        ("Apache-2.0", _APACHE),
        (
            "Apache-2.0",
            "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        ),
        ("BSD-2-Clause", _BSD.format(endorsement="")),
        ("BSD-3-Clause", _BSD.format(endorsement=_BSD_ENDORSEMENT)),
        ("ISC", _ISC),
        ("MPL-2.0", _MOZILLA),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    for spdx_id, name, version, date in _GNU_LICENSES:
        aliases_by_id[spdx_id] = [f"the {name}, version {version}"]
        templates.append((spdx_id, f"{name} Version {version}, {date}"))
        templates.append((spdx_id, _GNU.format(name=name, version=version)))
    for code, name in _CREATIVE_COMMONS:
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items():
            full_name = f"a Creative Commons {name} {version} {scope} License"
            aliases_by_id[f"CC-{code}-{version}"] = [f"CC {code} {version}", full_name]
    for spdx_id, aliases in aliases_by_id.items():
        templates.extend(
            (spdx_id, statement.format(name))
            for name in aliases
            for statement in _STATEMENTS
        )
    return templates
