"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license. Licenses in the same ``family`` have similar wording.

    A ``generic`` template is shared by several licenses and identifies only their family.
    """

    license: str
    family: str
    text: str
    generic: bool = False


_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# SPDX identifier, family and common names of each license.
_LICENSE_NAMES = (
    (
        "AGPL-3.0",
        "GNU",
        "the GNU Affero General Public License, version 3",
        "the AGPLv3",
    ),
    (
        "Apache-2.0",
        "Apache",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ),
    ("BSD-2-Clause", "BSD", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD", "the BSD 3-Clause License"),
    *(
        (
            f"CC-{code}-4.0",
            "CC",
            f"CC {code} 4.0",
            f"a Creative Commons {terms} 4.0",
            f"the Creative Commons {terms} 4.0",
        )
        for code, terms in _CC_TERMS.items()
    ),
    ("CC0-1.0", "CC", "CC0 1.0"),
    ("EPL-2.0", "EPL", "the Eclipse Public License 2.0"),
    ("GPL-2.0", "GNU", "the GNU General Public License, version 2", "the GPLv2"),
    ("GPL-3.0", "GNU", "the GNU General Public License, version 3", "the GPLv3"),
    ("ISC", "ISC", "the ISC License"),
    ("LGPL-2.0", "GNU", "the GNU Library General Public License, version 2"),
    ("LGPL-2.1", "GNU", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU", "the GNU Lesser General Public License, version 3"),
    ("MIT", "MIT", "the MIT License"),
    ("MPL-2.0", "MPL", "the Mozilla Public License, version 2.0"),
)
_VERBS = ("Licensed", "Released", "Distributed")

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
# The identifying sentence from each license's standard notice.
_NOTICES = (
    Template("AGPL-3.0", "GNU", _GNU_NOTICE.format("Affero General", "3")),
    Template("GPL-2.0", "GNU", _GNU_NOTICE.format("General", "2")),
    Template("GPL-3.0", "GNU", _GNU_NOTICE.format("General", "3")),
    Template("LGPL-2.0", "GNU", _GNU_NOTICE.format("Library General", "2")),
    Template("LGPL-2.0", "GNU", _GNU_NOTICE.format("Lesser General", "2")),
    Template("LGPL-2.1", "GNU", _GNU_NOTICE.format("Lesser General", "2.1")),
    Template("LGPL-3.0", "GNU", _GNU_NOTICE.format("Lesser General", "3")),
    Template(
        "Apache-2.0",
        "Apache",
        'under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License",
    ),
    Template("BSD", "BSD", _BSD_GRANT, generic=True),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("All-Rights-Reserved", "Proprietary", "All rights reserved"),
)

# The BSD licenses differ in what follows their second clause. The passages are kept short so that
# the shared words alone cannot reach the match threshold.
_BSD_CONTINUATIONS = (
    ("BSD-2-Clause", "This software is provided"),
    *(
        ("BSD-3-Clause", f"{marker} {opening}")
        for marker in ("*", "3.")
        for opening in ("Neither the", "The name of", "The names of")
    ),
    *(
        ("BSD-4-Clause", f"{marker} All advertising materials")
        for marker in ("*", "3.")
    ),
)
# SPDX identifier, family and a passage that uniquely identifies the license's full text.
_FULL_TEXTS = (
    (
        "AGPL-3.0",
        "GNU",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    ("Apache-2.0", "Apache", "Apache License Version 2.0, January 2004"),
    (
        "Artistic",
        "Artistic",
        "The intent of this document is to state the conditions under which a Package may be "
        "copied, such that the Copyright Holder maintains some semblance of artistic control",
    ),
    *(
        (spdx, "BSD", f"other materials provided with the distribution. {continuation}")
        for spdx, continuation in _BSD_CONTINUATIONS
    ),
    *(
        (
            f"CC-{code}-4.0",
            "CC",
            f"Creative Commons {terms} 4.0 International Public License",
        )
        for code, terms in _CC_TERMS.items()
    ),
    (
        "CC0-1.0",
        "CC",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ),
    ("EPL-2.0", "EPL", "Eclipse Public License - v 2.0 The accompanying program"),
    ("GFDL-1.2", "GFDL", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GFDL", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU", "GNU Lesser General Public License Version 3, 29 June 2007"),
    (
        "MPL-1.1",
        "MPL",
        'Mozilla Public License Version 1.1 1. Definitions. 1.0.1. "Commercial',
    ),
    ("MPL-2.0", "MPL", "Mozilla Public License Version 2.0 1. Definitions"),
)

TEMPLATES = (
    *_NOTICES,
    *(
        Template(spdx, family, f"SPDX-License-Identifier: {spdx}")
        for spdx, family, *_ in _LICENSE_NAMES
    ),
    *(
        Template(spdx, family, f"{verb} under {name}")
        for spdx, family, *names in _LICENSE_NAMES
        for name in names
        for verb in _VERBS
    ),
    *(Template(spdx, family, passage) for spdx, family, passage in _FULL_TEXTS),
)
