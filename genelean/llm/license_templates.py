"""Templates for common license notices, keyed by SPDX identifier.

The longer templates are the official notices that each license provides for inclusion in a work.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU = """free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: dict[str, list[str]] = {
    "MIT": ["Released under the MIT License.", _MIT],
    "ISC": ["Released under the ISC License.", _ISC],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD_CONDITIONS],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", _MPL],
    **{
        identifier: [
            f"Licensed under the {name}, version {version}.",
            _GNU.format(name=name, version=version),
        ]
        for identifier, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": [
            f"Licensed under CC {terms} 4.0.",
            f"Licensed under a Creative Commons {name} 4.0 International License.",
        ]
        for terms, name in _CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ["Licensed under CC0 1.0 Universal."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
