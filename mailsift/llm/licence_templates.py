"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text and the label assigned to documents that match it.

    If `key_phrases` is set, a fuzzy match is accepted as long as it contains all of them.
    Otherwise, the entire template text is the key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family or state that no licence is granted.
FAMILIES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# The names and SPDX identifiers under which licences are cited.
_LICENCE_NAMES = {
    "agpl": ("Affero General Public License", "AGPL-3.0", "AGPLv3"),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "bsd-2-clause": ("BSD-2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    "bsd-3-clause": ("BSD-3-Clause", "3-Clause BSD License", "New BSD License"),
    "bsl-1.0": ("Boost Software License",),
    "cc-by": ("Creative Commons Attribution", "creativecommons.org/licenses/by"),
    "cc-by-nc": ("CC BY-NC", "Attribution-NonCommercial", "licenses/by-nc"),
    "cc-by-nc-nd": ("CC BY-NC-ND", "NonCommercial-NoDerivatives", "licenses/by-nc-nd"),
    "cc-by-nc-sa": ("CC BY-NC-SA", "NonCommercial-ShareAlike", "licenses/by-nc-sa"),
    "cc-by-nd": ("CC BY-ND", "Attribution-NoDerivatives", "licenses/by-nd"),
    "cc-by-sa": ("CC BY-SA", "Attribution-ShareAlike", "licenses/by-sa"),
    "cc0": ("CC0 1.0", "creativecommons.org/publicdomain/zero"),
    "epl": ("Eclipse Public License", "EPL-2.0"),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2.0": (
        "GNU General Public License, version 2",
        "Identifier: GPL-2.0",
        "GPLv2",
    ),
    "gpl-3.0": (
        "GNU General Public License, version 3",
        "Identifier: GPL-3.0",
        "GPLv3",
    ),
    "isc": ("ISC License", "SPDX-License-Identifier: ISC"),
    "lgpl": ("Lesser General Public License", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "MIT Licence", "SPDX-License-Identifier: MIT"),
    "mpl-2.0": (
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
        "MPL-2.0",
    ),
    "unlicense": ("unlicense.org", "SPDX-License-Identifier: Unlicense"),
}

# The standard notices and opening grant clauses, as published by the licence stewards.
_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU General Public License as published by the Free Software Foundation, either
    version {} of the License, or (at your option) any later version."""
_NOTICES = (
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        ("Apache", "except in compliance"),
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        ("source and binary forms", "are permitted", "must retain"),
    ),
    Template(
        "bsd-3-clause",
        """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
        ("endorse or promote", "prior written permission"),
    ),
    Template("gpl-2.0", _GPL_NOTICE.format(2), ("GNU General Public", "version 2")),
    Template("gpl-3.0", _GPL_NOTICE.format(3), ("GNU General Public", "version 3")),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
        ("Mozilla Public", "2.0"),
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: The origin of this software must not be misrepresented""",
        ("is granted to anyone", "must not be misrepresented"),
    ),
)

TEMPLATES = (
    *FAMILIES,
    *(
        Template(label, name)
        for label, names in _LICENCE_NAMES.items()
        for name in names
    ),
    *_NOTICES,
)
