"""Wordings of common licences and of the notices that refer to them."""

import pkgutil
import re


def _text(name: str, start: str = "", end: str = "END OF TERMS AND CONDITIONS") -> str:
    """A whole licence from the folder `licenses`, from `start` on and without the advice that follows its `end`."""
    text = pkgutil.get_data(__package__, f"licenses/{name}.txt").decode()
    return text[text.index(start):].partition(end)[0].strip()


_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_GNU = """
This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as
published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.
"""
_BSD = _text("BSD", "Redistribution and use")
_GPL_3 = _text("GPL-3")
#: Made from the GPL, whose terms it shares but for the section on use over a network; the preamble differs slightly.
_AGPL_3 = re.sub(r"13\. Use with the GNU Affero.*?(?=14\. Revised)", """
13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source
of your version by providing access to the Corresponding Source from a network server at no charge, through some standard
or customary means of facilitating copying of software.
""", _GPL_3.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General"), flags=re.S)

LICENSES = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
""" + _AS_IS,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS.
""",
    "Apache-2.0 notice": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
""",
    "GPL-3.0 notice": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "MIT line": "Released under the MIT License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-2.0 notice": _GNU.format("General", 2),
    "LGPL-2.0 notice": _GNU.format("Library General", 2),
    "LGPL-2.1 notice": _GNU.format("Lesser General", 2.1),
    "LGPL-3.0 notice": _GNU.format("Lesser General", 3),
    "AGPL-3.0 notice": _GNU.format("Affero General", 3),
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD line": "Released under the BSD License.",
    "MPL-2.0 notice": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0
""",
    "CC0-1.0 notice": """
To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty.
""",
    "Unlicense": """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of
this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for
the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.
""" + _AS_IS.replace("AUTHORS OR\nCOPYRIGHT HOLDERS", "AUTHORS"),
    "BSD-3-Clause": _BSD,
    "BSD-2-Clause": re.sub(r"3\. Neither.*?permission\.", "", _BSD, flags=re.S),
    "Apache-2.0 text": _text("Apache-2.0"),
    "Artistic-1.0 text": _text("Artistic", 'The "Artistic', "The End"),
    "CC0-1.0 text": _text("CC0-1.0"),
    "GFDL-1.2 text": _text("GFDL-1.2", end="ADDENDUM"),
    "GFDL-1.3 text": _text("GFDL-1.3", end="ADDENDUM"),
    "GPL-1.0 text": _text("GPL-1"),
    "GPL-2.0 text": _text("GPL-2"),
    "GPL-3.0 text": _GPL_3,
    "AGPL-3.0 text": _AGPL_3,
    "LGPL-2.0 text": _text("LGPL-2"),
    "LGPL-2.1 text": _text("LGPL-2.1"),
    "LGPL-3.0 text": _text("LGPL-3"),
    "MPL-1.1 text": _text("MPL-1.1", end="EXHIBIT A -"),
    "MPL-2.0 text": _text("MPL-2.0", end="Exhibit A -"),
    "All rights reserved line": "All rights reserved.",
    "All rights reserved": "No part of this work may be reproduced without permission. All rights reserved.",
}
