"""Text templates for common licenses and license notices."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class Template(NamedTuple):
    """Reference text for a license, identified by its SPDX id where one exists.

    ``marks`` are keywords that distinguish it from similar texts. A match must contain all of them.
    """

    license: str
    category: str
    text: str
    marks: str = ""


# Standard license texts and headers, as published.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_3 = f"""{BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""
UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)

# The GNU licenses: id, the words before "Public License", and version.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
# The Creative Commons licenses: abbreviation, full name and category.
_CC_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_gnu_templates(spdx_id: str, kind: str, version: str) -> list[Template]:
    notice = f"under the GNU {kind} Public License, version {version}"
    texts = (
        GNU.format(kind=kind, version=version),
        notice,
        f"This work is licensed {notice}",
    )
    return [
        Template(spdx_id, "copyleft", text, f"GNU {kind} {version}") for text in texts
    ]


def _build_cc_templates(abbrev: str, full_name: str, category: str) -> list[Template]:
    notice = f"licensed under a Creative Commons {full_name} 4.0 International License"
    return [
        Template(
            f"CC-{abbrev}-4.0",
            category,
            f"Licensed under CC {abbrev} 4.0",
            f"CC {abbrev} 4",
        ),
        Template(f"CC-{abbrev}-4.0", category, notice, f"{full_name} 4"),
    ]


TEMPLATES = (
    Template("Unlicense", "public_domain", UNLICENSE, "unencumbered"),
    Template("CC0-1.0", "public_domain", "CC0 1.0 Universal", "CC0"),
    Template("MIT", "permissive", MIT),
    Template("MIT", "permissive", "Released under the MIT License", "MIT"),
    Template("ISC", "permissive", ISC),
    Template("BSD-2-Clause", "permissive", BSD_2),
    Template("BSD-3-Clause", "permissive", BSD_3, "endorse"),
    Template("Apache-2.0", "permissive", APACHE, "Apache"),
    Template("Apache-2.0", "permissive", APACHE[: APACHE.index(" (")], "Apache 2"),
    Template("MPL-2.0", "copyleft", MPL, "Mozilla 2"),
    *[template for spec in _GNU_LICENSES for template in _build_gnu_templates(*spec)],
    *[template for spec in _CC_LICENSES for template in _build_cc_templates(*spec)],
    Template("All-Rights-Reserved", "reserved", "All rights reserved"),
)
