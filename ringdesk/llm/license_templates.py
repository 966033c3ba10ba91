"""Default notice templates for the license scan, keyed by SPDX identifier."""

from __future__ import annotations

# Phrases used to refer to each license by name.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "under the ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "under the MIT License",
    "MPL-2.0": "Mozilla Public License, v. 2.0",
}

# Creative Commons license terms, their combinations and their versions.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("3.0", "4.0")

# Grant clauses of licenses that are usually quoted without the license name.
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
GNU_GRANT = """you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation, either version {} of the License"""
GRANTS = {
    "AGPL-3.0": GNU_GRANT.format("Affero General", "3"),
    "BSD-2-Clause": BSD_GRANT,
    "BSD-3-Clause": f"""{BSD_GRANT} 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "GPL-2.0": GNU_GRANT.format("General", "2"),
    "GPL-3.0": GNU_GRANT.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_GRANT.format("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Return the default (SPDX identifier, template text) pairs."""
    templates = [*TITLES.items(), *GRANTS.items()]
    templates += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in TITLES
    ]
    for kind in CC_KINDS:
        terms = "-".join(CC_TERMS[term] for term in kind.split("-"))
        for version in CC_VERSIONS:
            spdx_id = f"CC-{kind}-{version}"
            templates += [
                (spdx_id, spdx_id),
                (spdx_id, f"Creative Commons {terms} {version}"),
            ]
    return templates
