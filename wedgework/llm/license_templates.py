"""Text templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies license `label` when a span scores at least `min_score`."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


# Names of the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

# Additional license names and short statements, which require an exact match.
OTHER_PHRASES = (
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate("epl-name", "epl", "Eclipse Public License"),
    LicenseTemplate("bsd-name", "bsd", "BSD License"),
    LicenseTemplate("isc-name", "isc", "ISC License"),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0"),
    LicenseTemplate("cc-by-name", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-title", "cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate(
        "cc-by-sa-title", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate(
        "cc-by-nc-title", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate("mit-spdx", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-spdx", "apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl-spdx", "gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd-spdx", "bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("reserved", "all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the standard license notices, which allow fuzzy matches.
NOTICES = (
    LicenseTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.7,
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.7,
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        0.7,
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
