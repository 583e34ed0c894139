"""Texts that licence notices are compared with: full texts, the headers of source files, and short notices."""

from __future__ import annotations

from pathlib import Path

# One file per licence, named by its SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")

# SPDX identifier and the names by which notices call the licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache-2.0"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL-2.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"),
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_WARRANTY = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the
{name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GNU_NAMES = {
    "GPL-2.0": ("GNU General Public License", 2),
    "GPL-3.0": ("GNU General Public License", 3),
    "LGPL-2.1": ("GNU Lesser General Public License", 2.1),
    "LGPL-3.0": ("GNU Lesser General Public License", 3),
    "AGPL-3.0": ("GNU Affero General Public License", 3),
}
_CREATIVE_COMMONS = """This work is licensed under the {name}. To view a copy of this license, visit
https://creativecommons.org/licenses/{path}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."""

# Wordings of the licences' own standard notices, as published with them.  MIT and BSD files carry the full text or its start.
NOTICES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((spdx, (_GNU + more).format(name=name, version=version)) for spdx, (name, version) in _GNU_NAMES.items() for more in ("", _GNU_WARRANTY)),
    *((f"CC-{kind.upper()}-4.0", _CREATIVE_COMMONS.format(name=NAMES[f"CC-{kind.upper()}-4.0"][0], path=kind)) for kind in ("by", "by-sa", "by-nc")),
]


def templates() -> list[tuple[str, str]]:
    """``(licence, text)``: each full text and standard notice, and a short notice for each name."""
    full = [(spdx, (TEXTS / f"{spdx}.txt").read_text(encoding="utf-8")) for spdx in NAMES]
    short = [(spdx, f"Licensed under the {name}") for spdx, names in NAMES.items() for name in names]
    return [*full, *NOTICES, *short]
