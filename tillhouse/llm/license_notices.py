"""Templates for the names and standard notices of common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A ``text`` that identifies the license ``label``, ignoring case and punctuation.

    Without ``key_phrases``, the text must match word for word. With them, fuzzy matches are
    allowed as long as every key phrase matches exactly.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The corpus report counts and locates every occurrence of these short phrases.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

NOTICES = (
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    *(
        LicenseTemplate(
            label, notice.format(name, version), (name, f"version {version}")
        )
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
        for notice in (
            "{}, version {}",
            "under the terms of the {} as published by the Free Software Foundation, either "
            "version {} of the License",
        )
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
