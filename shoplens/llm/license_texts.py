"""Phrases and notices by which licences are known.

The notices are the usual wordings that files carry; case and punctuation
don't matter.  Words in square brackets tell a licence or version from others:
they must all be there, one after the other.  Labels are SPDX identifiers in
lower case, without "-only" and "-or-later".
"""

# Phrases that name a licence by themselves.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ADVERTS = """3. All [advertising materials mentioning features] or use of this software must display the following
    acknowledgement: This product includes software developed by the"""
_BSD_NAMES = [
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse or promote products] derived from this software without specific prior written permission.""",
    """3. The name of the author may not be used to [endorse or promote products] derived from this software
    without specific prior written permission.""",
]
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
    OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(*conditions: str) -> list[str]:
    """With and without the disclaimer."""
    start = " ".join([_BSD_START, *conditions])
    return [start, f"{start} {_BSD_END}"]


def _gnu(name: str, version: str, thing: str = "program") -> list[str]:
    """The name with its version, and the notice for files, whole and its first sentence."""
    first = f"""This {thing} is free software: you can redistribute it and/or modify it under the terms of the
        [GNU {name}] as published by the Free Software Foundation, either [version {version}] of the License, or
        (at your option) any later version."""
    return [
        f"This work is licensed under the [GNU {name}, version {version}]", f"[GNU {name}, version {version}]", f"[GNU {name} v{version}]",
        f"[GNU {name} v{version}.0]", first,
        f"""{first} This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more
        details. You should have received a copy of the GNU {name} along with this {thing}. If not, see
        https://www.gnu.org/licenses/""",
    ]


def _creative_commons() -> dict[str, list[str]]:
    kinds = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial",
             "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
             "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
    versions = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
    return {f"cc-{kind}-{version}": [
        f"This work is licensed under a [Creative Commons {name} {version}] {scope} License",
        f"[Creative Commons {name} {version}]", f"Licensed under [CC {kind} {version}]", f"[CC {kind} {version}]",
    ] for kind, name in kinds.items() for version, scope in versions.items()}


NOTICES = {
    "0bsd": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby [granted. THE SOFTWARE IS PROVIDED] "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""",
    ],
    "agpl-3.0": _gnu("Affero General Public License", "3"),
    "apache-1.0": ["Licensed under the [Apache License, Version 1.0]", "[Apache License, Version 1.0]"],
    "apache-1.1": ["Licensed under the [Apache License, Version 1.1]", "[Apache License, Version 1.1]"],
    "apache-2.0": [
        "Licensed under the [Apache License, Version 2.0]",
        "[Apache License, Version 2.0]",
        """Licensed under the [Apache License, Version 2].0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    ],
    "bsd-2-clause": _bsd(),
    "bsd-3-clause": [text for names in _BSD_NAMES for text in _bsd(names)],
    "bsd-4-clause": [text for names in _BSD_NAMES for text in _bsd(_BSD_ADVERTS, names)],
    "bsl-1.0": ["Distributed under the [Boost Software License, Version 1.0]"],
    "cc0-1.0": [
        "To the extent possible under law, the author has [waived all copyright and related or neighboring rights] to this work",
        "[CC0 1.0 Universal]",
    ],
    **_creative_commons(),
    "epl-1.0": ["made available under the terms of the [Eclipse Public License v1.0]"],
    "epl-2.0": ["made available under the terms of the [Eclipse Public License 2.0]",
                "made available under the terms of the [Eclipse Public License v. 2.0]"],
    "gpl-1.0": _gnu("General Public License", "1"),
    "gpl-2.0": _gnu("General Public License", "2"),
    "gpl-3.0": _gnu("General Public License", "3"),
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "lgpl-2.0": _gnu("Library General Public License", "2", "library"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3"),
    "mit": [
        "Released under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "mpl-1.1": [
        """The contents of this file are subject to the [Mozilla Public License Version 1.1] (the "License"); you may
        not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.mozilla.org/MPL/""",
        "[Mozilla Public License, Version 1.1]",
    ],
    "mpl-2.0": [
        """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "[Mozilla Public License, v. 2.0]", "[Mozilla Public License, Version 2.0]",
    ],
    "unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ],
    "zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use
        this software for any purpose, including commercial applications, and to alter it and redistribute it freely""",
    ],
}
