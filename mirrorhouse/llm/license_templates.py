"""Text templates for the names and notices of common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A phrase that identifies a license. Templates in a ``family`` are similar, so only the best match is reported."""

    license: str
    family: str
    text: str


# License names and distinctive sentences from their published notices.
_LICENSE_PHRASES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "ISC": [
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

# Names, terms and versions used to generate the GNU and Creative Commons templates.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def common_templates() -> list[LicenseTemplate]:
    """Return templates for common software and Creative Commons licenses, their SPDX tags, and all-rights-reserved."""
    phrases = dict(_LICENSE_PHRASES)
    for abbreviation, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            grant = f"{name} as published by the Free Software Foundation, either version {version} of the License"
            phrases[f"{abbreviation}-{float(version)}"] = [
                f"{name}, version {version}",
                grant,
            ]
    for terms in _CC_LICENSES:
        name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            phrases[f"CC-{terms}-{version}"] = [
                f"CC {terms} {version}",
                f"Creative Commons {name} {version}",
                f"creativecommons.org/licenses/{terms}/{version}",
            ]
    templates = [
        LicenseTemplate(name, _license_family(name), text)
        for name, texts in phrases.items()
        for text in texts
    ]
    return templates + [
        LicenseTemplate(name, "SPDX", f"SPDX-License-Identifier: {name}")
        for name in phrases
    ]


def _license_family(spdx_id: str) -> str:
    """Return the license family. GNU, Mozilla and Eclipse share one, as all are a "Public License" with a version."""
    prefix = spdx_id.partition("-")[0]
    return "Public License" if prefix in (*_GNU_LICENSES, "MPL", "EPL") else prefix
