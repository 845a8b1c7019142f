"""Default notice templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. Only a document's best matches within each ``family`` are reported."""

    license: str
    family: str
    terms: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# SPDX identifier, family, terms, and the license name as it appears in a one-line notice.
_LICENSE_NAMES = (
    ("MIT", "MIT", PERMISSIVE, "the MIT License"),
    ("Apache-2.0", "Apache", PERMISSIVE, "the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache", PERMISSIVE, "the Apache 2.0 License"),
    ("BSD-2-Clause", "BSD", PERMISSIVE, "the BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD", PERMISSIVE, "the BSD 3-Clause License"),
    ("ISC", "ISC", PERMISSIVE, "the ISC License"),
    ("MPL-2.0", "MPL", COPYLEFT, "the Mozilla Public License 2.0"),
    ("GPL-2.0", "GNU", COPYLEFT, "the GNU General Public License, version 2"),
    ("GPL-3.0", "GNU", COPYLEFT, "the GNU General Public License, version 3"),
    ("LGPL-3.0", "GNU", COPYLEFT, "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU", COPYLEFT, "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC", PERMISSIVE, "CC0 1.0"),
    ("CC-BY-4.0", "CC", PERMISSIVE, "CC BY 4.0"),
    (
        "CC-BY-4.0",
        "CC",
        PERMISSIVE,
        "a Creative Commons Attribution 4.0 International License",
    ),
    ("CC-BY-SA-4.0", "CC", COPYLEFT, "CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "CC",
        COPYLEFT,
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC-BY-NC-4.0", "CC", RESTRICTED, "CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "CC",
        RESTRICTED,
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-ND-4.0", "CC", RESTRICTED, "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC", RESTRICTED, "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC", RESTRICTED, "CC BY-NC-ND 4.0"),
)

# Grant clauses from the standard license texts and headers.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)
_APACHE_GRANT = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_MPL_GRANT = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_GPL_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License"
)
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, family, terms, f"under {name}")
        for spdx_id, family, terms, name in _LICENSE_NAMES
    ),
    LicenseTemplate("MIT", "MIT", PERMISSIVE, _MIT_GRANT),
    LicenseTemplate("Apache-2.0", "Apache", PERMISSIVE, _APACHE_GRANT),
    LicenseTemplate("BSD", "BSD", PERMISSIVE, _BSD_GRANT),
    LicenseTemplate("ISC", "ISC", PERMISSIVE, _ISC_GRANT),
    LicenseTemplate("MPL-2.0", "MPL", COPYLEFT, _MPL_GRANT),
    LicenseTemplate("GPL-2.0", "GNU", COPYLEFT, _GPL_GRANT.format(2)),
    LicenseTemplate("GPL-3.0", "GNU", COPYLEFT, _GPL_GRANT.format(3)),
    LicenseTemplate("Unlicense", "Unlicense", PERMISSIVE, _UNLICENSE_GRANT),
    LicenseTemplate(
        "All-Rights-Reserved", "Reserved", RESTRICTED, "All rights reserved."
    ),
)
