"""Text templates for common license notices."""

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"
# License categories, ordered from least to most restrictive.
TERMS = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED)


class LicenseTemplate(NamedTuple):
    """A license identifier, its category from ``TERMS`` and the notice text to match."""

    license: str
    terms: str
    text: str


# SPDX identifier, category and common names of licenses that notices reference by name.
_NAMED_LICENSES = (
    ("CC0-1.0", PUBLIC_DOMAIN, ["CC0 1.0"]),
    ("MIT", PERMISSIVE, ["the MIT License"]),
    ("ISC", PERMISSIVE, ["the ISC License"]),
    ("BSD-2-Clause", PERMISSIVE, ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", PERMISSIVE, ["the BSD 3-Clause License"]),
    (
        "Apache-2.0",
        PERMISSIVE,
        ["the Apache License, Version 2.0", "the Apache License 2.0"],
    ),
    ("CC-BY-4.0", PERMISSIVE, ["CC BY 4.0", "a Creative Commons Attribution 4.0"]),
    (
        "CC-BY-SA-4.0",
        COPYLEFT,
        ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    ),
    ("MPL-2.0", COPYLEFT, ["the Mozilla Public License, version 2.0"]),
    ("LGPL-3.0", COPYLEFT, ["the GNU Lesser General Public License, version 3"]),
    ("GPL-2.0", COPYLEFT, ["the GNU General Public License, version 2"]),
    ("GPL-3.0", COPYLEFT, ["the GNU General Public License, version 3"]),
    ("AGPL-3.0", COPYLEFT, ["the GNU Affero General Public License, version 3"]),
    (
        "CC-BY-NC-4.0",
        RESTRICTED,
        ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0"],
    ),
    (
        "CC-BY-ND-4.0",
        RESTRICTED,
        ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0"],
    ),
    ("CC-BY-NC-SA-4.0", RESTRICTED, ["CC BY-NC-SA 4.0"]),
    ("CC-BY-NC-ND-4.0", RESTRICTED, ["CC BY-NC-ND 4.0"]),
)
_GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

# Notices with license-specific wording, and excerpts that identify full license texts.
_VERBATIM_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", RESERVED, "All rights reserved."),
    LicenseTemplate(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "BSD",
        PERMISSIVE,
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        LicenseTemplate(
            f"GPL-{version}.0",
            COPYLEFT,
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
        )
        for version in (2, 3)
    ),
)

STANDARD_TEMPLATES = (
    *_VERBATIM_TEMPLATES,
    *(
        LicenseTemplate(spdx_id, terms, f"{grant} {name}")
        for spdx_id, terms, names in _NAMED_LICENSES
        for name in names
        for grant in _GRANT_PHRASES
    ),
)
