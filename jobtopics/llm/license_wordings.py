"""How texts say which license they are under, by SPDX identifier.

There are short wordings made from the names of licenses, the headers that licenses ask
for, and the whole texts of the licenses in the folder ``license_texts``.
"""

from __future__ import annotations

from pathlib import Path

#: Whole texts to match against, not to license anything by.  AGPL-3.0 is put together from the
#: GPL-3.0 text and may differ from the original in single words; it tells the two apart.
_TEXTS = Path(__file__).parent / "license_texts"

#: Wordings that are not made from a name.
_OWN = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                   "specific language governing permissions and limitations under the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    # The BSD licenses begin alike; the third clause is what tells them apart.
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                "you may not use this file except in compliance with the License."],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License v1.0 which accompanies this distribution"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt "
                "or copy at http://www.boost.org/LICENSE_1_0.txt)"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work", "http://creativecommons.org/publicdomain/zero/1.0/"],
}

_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "BSL-1.0": ["Boost Software License", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense License"],
    "MPL-1.0": ["Mozilla Public License, Version 1.0", "Mozilla Public License 1.0", "MPL 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0",
                "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "EUPL-1.1": ["European Union Public Licence, Version 1.1", "EUPL 1.1"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL 1.2"],
    "CDDL-1.0": ["Common Development and Distribution License", "CDDL 1.0"],
    "OFL-1.1": ["SIL Open Font License", "SIL Open Font License, Version 1.1"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "PSF-2.0": ["Python Software Foundation License", "PSF License"],
    "PostgreSQL": ["PostgreSQL License"],
    "GFDL-1.1": ["GNU Free Documentation License, Version 1.1"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    # Without a version, any may be chosen.
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License", "GNU AGPL"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 License"],
}
_WAYS = ("under the {}", "licensed under the {}", "released under the {}", "distributed under the {}",
         "available under the {}", "under the terms of the {}")

_GNU = {"GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")),
        "LGPL": ("GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
        "AGPL": ("GNU Affero General Public License", ("3.0",))}
_GNU_HEADERS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {n} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} "
    "version {n} as published by the Free Software Foundation.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation; version {n} of the License.")
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You "
    "should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def all_wordings(min_words: int) -> dict[str, list[str]]:
    """All wordings by license; names too short to make ``min_words`` words are left to longer wordings."""
    found = {license_: list(texts) for license_, texts in _OWN.items()}

    def add(license_: str, *texts: str) -> None:
        plain = ["".join(c if c.isalnum() else " " for c in text).split() for text in texts]
        found.setdefault(license_, []).extend(t for t, words in zip(texts, plain) if len(words) >= min_words)

    names = {license_: list(texts) for license_, texts in _NAMES.items()}
    for short, (name, versions) in _GNU.items():
        for version in versions:
            n = version.removesuffix(".0")
            license_ = f"{short}-{version}"
            names[license_] = [f"{name}, version {n}", f"{name} v{n}", f"{name} v{version}", f"GNU {short} version {n}",
                               f"GNU {short} v{n}", f"{short} version {n}", f"{short}v{n}", f"{short} v{n}"]
            for header in _GNU_HEADERS:
                add(license_, header.format(name=name, n=n), (header + _GNU_REST).format(name=name, n=n))
    for license_, known in names.items():
        add(license_, f"SPDX-License-Identifier: {license_}", *(way.format(name) for name in known for way in _WAYS))
    for short, name in _CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            add(f"CC-{short}-{version}", f"SPDX-License-Identifier: CC-{short}-{version}",
                f"under CC {short} {version}", f"licensed under CC {short} {version}",
                f"licensed under a Creative Commons {name} {version} {scope} License",
                f"licensed under the Creative Commons {name} {version} {scope} License",
                f"Creative Commons {name} {version}", f"creativecommons.org/licenses/{short.lower()}/{version}")
    for path in sorted(_TEXTS.glob("*.txt")):
        add(path.stem, path.read_text(encoding="utf-8"))
    return found
