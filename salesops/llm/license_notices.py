"""Usual license notices, by SPDX identifier: headers, short forms, short licenses and titles of long ones.

Words in braces tell a license from its relatives. A notice that leaves the version or variant
open has the name of the family alone, such as GPL or BSD.
"""

from __future__ import annotations

from collections.abc import Iterator

_REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                   "that the following conditions are met")
_CLAUSES = (_REDISTRIBUTION + ": Redistributions of source code must retain the above copyright notice, this list of conditions "
            "and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided ")
_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
          "documentation files (the \"Software\"), to deal {in the Software without restriction}")
_RIGHTS = (_GRANT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
           "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions: ")
_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "

_TEXTS = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/"),
    ("MIT", _GRANT),
    ("MIT", _RIGHTS + "The above copyright notice and {this permission notice} shall be included in all copies or substantial "
                      "portions of the Software."),
    ("NCSA", _RIGHTS + "{Redistributions of source code} must retain the above copyright notice, this list of conditions and the "
                       "following disclaimers."),
    ("BSD", _REDISTRIBUTION),
    ("BSD-2-Clause", _CLAUSES + "{with the distribution. THIS SOFTWARE IS PROVIDED}"),
    ("BSD-3-Clause", _CLAUSES + "with the distribution. {Neither the name of} the copyright holder nor the names of its contributors "
                                "may be used to {endorse or promote products} derived from this software"),
    ("BSD-3-Clause", _CLAUSES + "with the distribution. {The name of} the author {may not be used to endorse or promote products} "
                                "derived from this software"),
    ("BSD-4-Clause", _CLAUSES + "with the distribution. {All advertising materials} mentioning features or use of this software must "
                                "display the following acknowledgement"),
    ("ISC", _USE + "{hereby granted, provided that} the above copyright notice {and this permission notice} appear in all copies"),
    ("0BSD", _USE + "{hereby granted. THE SOFTWARE IS PROVIDED}"),
    ("HPND", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is "
             "hereby granted, provided that the above copyright notice appear in all copies {and that both that} copyright notice and "
             "this permission notice appear in supporting documentation"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
             "it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("Unlicense", "This is {free and unencumbered software} released into the public domain"),
    ("WTFPL", "{DO WHAT THE FUCK YOU WANT TO} PUBLIC LICENSE"),
    ("CC0-1.0", "To the extent possible under law, the author has {dedicated all copyright} and related and neighboring rights to "
                "this software to the public domain worldwide"),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this "
                "work"),
    ("CC0-1.0", "Creative Commons Legal Code {CC0 1.0 Universal}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    *[(f"MPL-{v}", f"The contents of this file are subject to the {{Mozilla Public License Version {v}}} (the \"License\"); you may "
                   "not use this file except in compliance with the License") for v in ("1.0", "1.1")],
    *[(f"MPL-{v}", f"{{Mozilla Public License Version {v}}} 1. Definitions") for v in ("1.0", "1.1", "2.0")],
    *[(f"EPL-{v}", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
                   f"{form}{v}}}") for v in ("1.0", "2.0") for form in ("", "v", "v. ", "Version ")],
    *[(f"EPL-{v}", f"{{Eclipse Public License - v {v}}} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
                   "LICENSE") for v in ("1.0", "2.0")],
]

#: Licenses that have no versions, with what they are called.
_NAMED = [
    ("MIT", "MIT"), ("MIT", "Expat"), ("ISC", "ISC"), ("BSD", "BSD"), ("Zlib", "zlib"), ("Unlicense", "Unlicense"), ("WTFPL", "WTFPL"),
    *[("BSD-2-Clause", x) for x in ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD", "BSD-2-Clause")],
    *[("BSD-3-Clause", x) for x in ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD")],
    ("BSD-4-Clause", "BSD 4-Clause"), ("BSD-4-Clause", "4-Clause BSD"), ("0BSD", "Zero-Clause BSD"), ("0BSD", "0BSD"),
]

_VERSIONED = [
    ("Apache", "Apache License", "1.0 1.1 2.0"), ("Apache", "Apache Software License", "1.0 1.1 2.0"), ("Apache", "Apache", "2.0"),
    ("MPL", "Mozilla Public License", "1.0 1.1 2.0"), ("MPL", "MPL", "1.0 1.1 2.0"), ("EPL", "Eclipse Public License", "1.0 2.0"),
    ("EPL", "EPL", "1.0 2.0"), ("EUPL", "European Union Public Licence", "1.0 1.1 1.2"), ("EUPL", "EUPL", "1.0 1.1 1.2"),
    ("CDDL", "Common Development and Distribution License", "1.0 1.1"), ("CDDL", "CDDL", "1.0 1.1"),
    ("CPL", "Common Public License", "1.0"), ("Artistic", "Artistic License", "1.0 2.0"), ("BSL", "Boost Software License", "1.0"),
    ("OFL", "SIL Open Font License", "1.0 1.1"), ("AFL", "Academic Free License", "2.1 3.0"), ("OSL", "Open Software License", "2.1 3.0"),
    ("MS-PL", "Microsoft Public License", ""), ("CC0", "CC0", "1.0"), ("CC0", "Creative Commons Zero", "1.0"),
    ("GFDL", "GNU Free Documentation License", "1.1 1.2 1.3"),
]

_GNU = [
    ("GPL", "GNU General Public License", "GPL", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "GNU Lesser General Public License", "LGPL", {"2": "", "2.1": "February 1999", "3": "29 June 2007"}),
    ("LGPL", "GNU Library General Public License", "LGPL", {"2": "June 1991", "2.1": "", "3": ""}),
    ("AGPL", "GNU Affero General Public License", "AGPL", {"3": "19 November 2007"}),
]

_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu() -> Iterator[tuple[str, str]]:
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the "
    for family, name, short, versions in _GNU:
        yield family, f"licensed under the {{{name}}}"
        yield family, f"{free}{{{name}}} as published by the Free Software Foundation"
        for v, date in versions.items():
            license_ = f"{family}-{v if '.' in v else v + '.0'}"
            yield license_, f"{free}{{{name}}} as published by the Free Software Foundation, either {{version {v} of}} the License"
            yield license_, f"{free}{{{name} version {v}}} as published by the Free Software Foundation"
            for form in ("version ", "v", ""):
                yield license_, f"This work is licensed under the {{{name}, {form}{v}}}"
                yield license_, f"licensed under the {{{name}, {form}{v}}}"
                yield license_, f"licensed under the {{{short} {form}{v}}}"
            yield license_, f"licensed under the {{{short}v{v}}}"
            if date:
                yield license_, f"{{{name} Version {v}, {date}}} Copyright (C) Free Software Foundation, Inc."


def _commons() -> Iterator[tuple[str, str]]:
    for code, name in _COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{code}-{v}", f"Licensed under {{CC {code} {v}}}"
            yield f"CC-{code}-{v}", f"licensed under a {{Creative Commons {name} {v}}}"
            yield f"CC-{code}-{v}", f"http://{{creativecommons.org/licenses/{code}/{v}}}"


def _short() -> Iterator[tuple[str, str]]:
    for license_, name in _NAMED:
        yield license_, f"Licensed under the {{{name}}} License"
    for family, name, versions in _VERSIONED:
        for v in versions.split():
            for form in ("Version ", "v", "v. ", ""):
                yield f"{family}-{v}", f"Licensed under the {{{name}, {form}{v}}}"
        if not versions:
            yield family, f"Licensed under the {{{name}}}"


def _notices() -> Iterator[tuple[str, str]]:
    for license_, text in (*_TEXTS, *_gnu(), *_commons(), *_short()):
        yield license_, text
        if text.lower().startswith("licensed under"):
            yield license_, "Released" + text[len("licensed"):]
            yield license_, "Distributed" + text[len("licensed"):]


NOTICES = list(dict.fromkeys(_notices()))
