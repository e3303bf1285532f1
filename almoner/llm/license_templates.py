"""Full texts and standard notices of common licences, keyed by SPDX identifier.

Phrases in braces distinguish a licence from similar ones and must match exactly.
"""

from almoner.llm.blocks import read_package_text

# Licences whose official full texts are bundled in `license_texts`.
_FULL_TEXT_NAMES = (
    "Apache-2.0",
    "Artistic-1.0-Perl",
    "CC0-1.0",
    "GFDL-1.2",
    "GFDL-1.3",
    "GPL-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "MPL-1.1",
    "MPL-2.0",
)
FULL_TEXTS = {
    spdx_id: read_package_text("license_texts", f"{spdx_id}.txt").strip()
    for spdx_id in _FULL_TEXT_NAMES
}

# The first two conditions and the disclaimer are shared by the BSD licences.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any
way out of the use of this software, even if advised of the possibility of such damage."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote} products derived from this software without specific prior written permission."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the software or the use or other dealings in the software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties
of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
contract, negligence or other tortious action, arising out of or in connection with the use or performance of this
software."""

_APACHE_HEADER = """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

# Short and long GNU notice templates, followed by the name and version to substitute for each licence.
_GNU_NOTICES = (
    "This work is licensed under the {%s} Public License, version {%s}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of the {%s} Public
    License as published by the Free Software Foundation, either version {%s} of the License, or (at your option) any
    later version.""",
)
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.0": ("GNU Library General", "2"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}

# Creative Commons licence abbreviations mapped to full names, followed by the commonly used versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("3.0", "4.0")

TEMPLATES = (
    *FULL_TEXTS.items(),
    ("MIT", MIT),
    ("MIT", "Released under the {MIT License}."),
    ("ISC", _ISC),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}."),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "Dedicated to the public domain under {CC0} 1.0 Universal."),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}."),
    *(
        (spdx_id, notice % format_args)
        for spdx_id, format_args in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        (f"CC-{short_name}-{version}", notice)
        for short_name, full_name in _CC_LICENSES.items()
        for version in _CC_VERSIONS
        for notice in (
            f"Licensed under {{CC {short_name} {version}}}.",
            f"This work is licensed under a {{Creative Commons {full_name} {version}}} International License.",
        )
    ),
)
