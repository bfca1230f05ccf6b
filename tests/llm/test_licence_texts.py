"""Licences recognised from their texts and notices as published."""

import pytest

from pricelens.llm.license_scan import licence_sentences, match_rules

MIT = """MIT License

Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU = """# This {} is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""


@pytest.mark.parametrize(
    "text, licence",
    [
        (MIT, "MIT"),
        (ISC, "ISC"),
        (BSD, "BSD-2-Clause"),
        (BSD + ENDORSEMENT.format("the copyright holder"), "BSD-3-Clause"),
        (BSD + ENDORSEMENT.format("Example Inc."), "BSD-3-Clause"),
        (BSD + ENDORSEMENT.format("the University"), "BSD-3-Clause"),
        (GNU.format("program", ";", "General", ";", 2), "GPL-2.0-or-later"),
        (GNU.format("program", ":", "General", ",", 3), "GPL-3.0-or-later"),
        (GNU.format("library", ";", "Lesser General", ";", 2.1), "LGPL-2.1-or-later"),
        (GNU.format("program", ":", "Affero General", ",", 3), "AGPL-3.0-or-later"),
        (MPL, "MPL-2.0"),
    ],
)
def test_published_texts_are_recognised(text, licence):
    assert match_rules(licence_sentences(text)) == ([licence], [])


@pytest.mark.parametrize(
    "text, licences",
    [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("Distributed under the MIT License.", ["MIT"]),
        ("Some prose first. Released under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("This software is released under the Apache License 2.0.", ["Apache-2.0"]),
        ("The code is available under the terms of the Mozilla Public License 2.0", ["MPL-2.0"]),
        ("This project is not licensed under the MIT License.", []),
        ("The talks were published under the old regime.", []),
    ],
)
def test_everyday_notices_are_recognised(text, licences):
    assert match_rules(licence_sentences(text)) == (licences, [])
