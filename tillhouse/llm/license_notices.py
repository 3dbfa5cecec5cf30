"""Names and notice texts of common licences, used as templates for licence detection."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_CREATIVE_COMMONS_TEMPLATE = "Creative Commons Attribution{} 4.0 International License"

# Common names for each licence, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", _CREATIVE_COMMONS_TEMPLATE.format("")],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial"),
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NoDerivatives"),
    ],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", _CREATIVE_COMMONS_TEMPLATE.format("-ShareAlike")],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3 License"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3 License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}

_GNU_HEADER_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation, either version "
    "{} of the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

# Standard file headers and grant clauses for each licence.
NOTICE_TEXTS = {
    "AGPL-3.0": [_GNU_HEADER_TEMPLATE.format("Affero ", 3)],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", _BSD_ENDORSEMENT],
    "GPL-2.0": [
        _GNU_HEADER_TEMPLATE.format("", 2),
        "GNU General Public License, Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_HEADER_TEMPLATE.format("", 3),
        "GNU General Public License, Version 3, 29 June 2007",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "LGPL-2.1": [_GNU_HEADER_TEMPLATE.format("Lesser ", 2.1)],
    "LGPL-3.0": [
        _GNU_HEADER_TEMPLATE.format("Lesser ", 3),
        "GNU Lesser General Public License, Version 3, 29 June 2007",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}

# Common phrases for declaring a licence by name.
NOTICE_PHRASES = (
    "{}",
    "Licensed under {}",
    "This work is licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "Available under the {}",
)


def build_default_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (licence identifier, notice text) pairs."""
    name_templates = [
        (key, phrase.format(name))
        for key in LICENSE_NAMES
        for name in LICENSE_NAMES[key]
        for phrase in NOTICE_PHRASES
    ]
    spdx_templates = [(key, f"SPDX-License-Identifier: {key}") for key in LICENSE_NAMES]
    return (
        name_templates
        + spdx_templates
        + [(key, text) for key, texts in NOTICE_TEXTS.items() for text in texts]
    )
