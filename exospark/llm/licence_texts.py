"""Built-in licence texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
You should have received a copy of the GNU {kind} Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""

# Full texts of short licences, and the standard headers of long ones.
FULL_TEXTS = {
    "MIT": f"""{_MIT_GRANT}, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_MIT_DISCLAIMER}""",
    "MIT-0": f"{_MIT_GRANT}.\n{_MIT_DISCLAIMER}",
    "ISC": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_DISCLAIMER}""",
    "0BSD": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
{_ISC_DISCLAIMER}""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
{_BSD_DISCLAIMER}""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_HEADER.format(kind="General", version=2),
    "GPL-3.0-or-later": _GNU_HEADER.format(kind="General", version=3),
    "LGPL-3.0-or-later": _GNU_HEADER.format(kind="Lesser General", version=3),
    "AGPL-3.0-or-later": _GNU_HEADER.format(kind="Affero General", version=3),
}

# Digests of the long licences' official texts: the full text and, if it has an appendix, the text without it.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    "CC0-1.0": ("2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f",),
    "GFDL-1.3-only": (
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    "GPL-2.0-only": (
        "8cee8d8e95c14d5f3b128122e79928a80c8cb4921e5e1e6a20ed53591c9a6876",
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
    ),
    "GPL-3.0-only": (
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    "LGPL-2.0-only": (
        "bf8203d1543cad4980e6d83fe04d365b8fc96bec2553d3d490ee840cfbba1875",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    "LGPL-2.1-only": (
        "6b53395af155635da90d3cf57acf8fb22f54f02caf5e8d97afd59d8a61e0f5b3",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("35d0c076cc4074902ba1f244a3ea4aeaeaa2f9b72bce1591b0ec0040d921d95e",),
    "MPL-2.0": ("8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",),
}

# Licence names used in titles and one-line notices, in addition to the SPDX identifier.
LICENCE_NAMES = {
    "MIT": "MIT License",
    "MIT-0": "MIT No Attribution",
    "ISC": "ISC License",
    "0BSD": "BSD Zero Clause License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "GPL-2.0-only": "GNU General Public License, version 2",
    "GPL-2.0-or-later": "GNU General Public License, version 2 or later",
    "GPL-3.0-only": "GNU General Public License, version 3",
    "GPL-3.0-or-later": "GNU General Public License, version 3 or later",
    "LGPL-3.0-only": "GNU Lesser General Public License, version 3",
    "LGPL-3.0-or-later": "GNU Lesser General Public License, version 3 or later",
    "AGPL-3.0-only": "GNU Affero General Public License, version 3",
    "AGPL-3.0-or-later": "GNU Affero General Public License, version 3 or later",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-ND-4.0": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}

# Opening phrases of one-line licence notices.
_NOTICE_PREFIXES = [
    f"{subject} {verb} under"
    for subject in ("", "This work is", "This project is", "This software is")
    for verb in ("licensed", "released", "distributed", "available")
]


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for each licence variant: full text with and without a title, and one-line notices."""
    yield from FULL_TEXTS.items()
    for spdx_id, name in LICENCE_NAMES.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        suffixes = (
            spdx_id,
            f"the {spdx_id}",
            name,
            f"a {name}",
            f"the {name}",
            f"the terms of the {name}",
        )
        yield from (
            (spdx_id, f"{prefix} {suffix}")
            for prefix in _NOTICE_PREFIXES
            for suffix in suffixes
        )
        if spdx_id in FULL_TEXTS:
            titles = (name, f"The {name}", f"The {name} ({spdx_id})")
            yield from (
                (spdx_id, f"{title}\n{FULL_TEXTS[spdx_id]}") for title in titles
            )
