"""Reference texts for common licences and licence notices, labelled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text that identifies a licence."""

    license: str
    text: str


# Full texts of short licences, and the headers or opening passages of longer ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# The full names and versions of the GNU licences.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
# Maps Creative Commons licence abbreviations to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

TEMPLATES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    Template("BSD-3-Clause", f"{_BSD_TWO_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}"),
    Template("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    Template("ISC", _ISC_GRANT),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("MIT", "Licensed under the MIT License."),
    Template("MIT", "This project is licensed under the MIT License."),
    Template("MIT", _MIT_GRANT),
    Template("MIT", f"{_MIT_GRANT}\n\n{_MIT_CONDITIONS}"),
    Template("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        Template(spdx_id, notice.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for notice in (
            "This work is licensed under the {name}, version {version}.",
            _GNU_HEADER,
        )
    ),
    *(
        Template(f"CC-{short_name}-4.0", notice)
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for notice in (
            f"Licensed under CC {short_name} 4.0.",
            f"This work is licensed under a Creative Commons {full_name} 4.0 International License.",
        )
    ),
)
