"""Text templates for common license notices, keyed by SPDX identifier. A license may have multiple templates."""

from __future__ import annotations

# GNU license identifier -> (name, version, date in the header of the full license text).
GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.1": ("GNU Free Documentation License", "1.1", "March 2000"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
}
GNU_NOTICES = (
    "under the {name}, version {version}",
    "{name} Version {version}, {date}",
)
SOFTWARE_NOTICES = (
    "under the terms of the {name} as published by the Free Software Foundation, either version {version}",
    "under the terms of the {name} version {version} as published by the Free Software Foundation",
)
DOCUMENTATION_NOTICES = (
    "under the terms of the {name}, Version {version} or any later version published by",
)

# Creative Commons license abbreviation -> full name.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
CREATIVE_COMMONS_NOTICES = ("CC {short} {version}", "Creative Commons {full} {version}")

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Licenses detected only by their SPDX tag.
SPDX_ONLY_LICENSES = (
    "0BSD",
    "BSD-4-Clause",
    "BSL-1.0",
    "CDDL-1.0",
    "EUPL-1.2",
    "MIT-0",
    "PostgreSQL",
    "PSF-2.0",
    "Zlib",
)

TEXT_TEMPLATES: tuple[tuple[str, str], ...] = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    (
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied",
    ),
    ("Artistic-2.0", "The Artistic License 2.0"),
    *(
        (f"EPL-{version}", f"Eclipse Public License - v {version}")
        for version in ("1.0", "2.0")
    ),
    *(
        (f"MPL-{version}", f"Mozilla Public License Version {version}")
        for version in ("1.0", "1.1", "2.0")
    ),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT}"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (identifier, notice.format(name=name, version=version, date=date))
        for identifier, (name, version, date) in GNU_LICENSES.items()
        for notice in GNU_NOTICES
        + (DOCUMENTATION_NOTICES if identifier.startswith("GFDL") else SOFTWARE_NOTICES)
    ),
    *(
        (
            f"CC-{short}-{version}",
            notice.format(short=short, full=full, version=version),
        )
        for short, full in CREATIVE_COMMONS.items()
        for version in CREATIVE_COMMONS_VERSIONS
        for notice in CREATIVE_COMMONS_NOTICES
    ),
)

# Creative Commons SPDX tags are already covered by their text templates.
SPDX_IDENTIFIERS = [
    name
    for name in (*dict(TEXT_TEMPLATES), *SPDX_ONLY_LICENSES)
    if not name.startswith(("CC-", "LicenseRef-"))
]
TEMPLATES = (
    *TEXT_TEMPLATES,
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX_IDENTIFIERS),
)
