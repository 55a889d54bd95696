"""Names and templates used to detect common licenses, as (label, text) pairs."""

from importlib.resources import files

from cartload.llm.words import ALPHANUMERIC_TRANSLATION

# License names that are reported as mentions wherever they appear.
LICENSE_NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_LICENSE_FILES = (
    ("mit", "mit"),
    ("apache", "apache-2.0"),
    ("bsd", "bsd-2-clause"),
    ("bsd", "bsd-3-clause"),
    ("isc", "isc"),
    ("mpl", "mpl-2.0"),
    ("unlicense", "unlicense"),
    ("gpl", "gpl-2"),
    ("gpl", "gpl-3"),
    ("lgpl", "lgpl-2.1"),
    ("lgpl", "lgpl-3"),
    ("cc0", "cc0-1.0"),
    ("cc-by-sa", "cc-by-sa-4.0"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version. This program is distributed in the hope that it will be useful, "
    "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR "
    "A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of "
    "the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_GNU_TITLES = (
    ("gpl", "General Public License"),
    ("lgpl", "Lesser General Public License"),
    ("agpl", "Affero General Public License"),
)
_CREATIVE_COMMONS_TITLES = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)


def _read_license_text(name: str) -> str:
    """Read a license as space-separated words, since matching ignores layout and punctuation."""
    path = files("cartload.llm").joinpath("license_bodies", f"{name}.txt")
    return b" ".join(
        path.read_bytes().translate(ALPHANUMERIC_TRANSLATION).split()
    ).decode()


# Full license texts, their file headers, and common one-line notices.
TEMPLATES = (
    *((label, _read_license_text(name)) for label, name in _LICENSE_FILES),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/ LICENSE-2.0 Unless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("mit", "Licensed under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Licensed under the BSD License"),
    ("mpl", "Licensed under the Mozilla Public License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    *((label, _GNU_NOTICE.format(title)) for label, title in _GNU_TITLES),
    *((label, f"Licensed under the GNU {title}") for label, title in _GNU_TITLES),
    *(
        (label, f"Creative Commons {title} 4.0")
        for label, title in _CREATIVE_COMMONS_TITLES
    ),
    *((label, f"{label} 4.0") for label, _ in _CREATIVE_COMMONS_TITLES),
)
