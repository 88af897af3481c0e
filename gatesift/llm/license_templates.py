"""Templates for detecting common public licences by their standard notices and short names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A notice for the licence ``label``. A match must contain all ``key_phrases`` verbatim (default: the full text)."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Name-only templates for the three most common licences.
NAME_TEMPLATES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

_GNU_KINDS = {
    "gpl": "GNU General",
    "lgpl": "GNU Lesser General",
    "agpl": "GNU Affero General",
}
_GNU_TEMPLATES = tuple(
    template
    for label, kind in _GNU_KINDS.items()
    for template in (
        Template(label, f"{kind} Public License"),
        Template(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {kind} Public License "
            "as published by the Free Software Foundation",
            (f"{kind} Public",),
        ),
    )
)

_CREATIVE_COMMONS_KINDS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_TEMPLATES = tuple(
    Template(f"cc-{code}", f"{name} {version}")
    for code, title in _CREATIVE_COMMONS_KINDS.items()
    for name in (f"CC {code}", f"Creative Commons {title}")
    for version in ("2.0", "3.0", "4.0")
)

_SPDX_FAMILIES = (
    "mit",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "bsd",
    "isc",
    "mpl",
    "epl",
    "zlib",
    "cc0",
    "unlicense",
)
_SPDX_TEMPLATES = tuple(
    Template(label, f"SPDX-License-Identifier: {label}") for label in _SPDX_FAMILIES
)

_NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        ("apache", "except in compliance"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file",
        ("mozilla public",),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
        ("is granted to anyone", "redistribute it freely"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("boost", "Boost Software License"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (
    NAME_TEMPLATES
    + _NOTICE_TEMPLATES
    + _GNU_TEMPLATES
    + _CREATIVE_COMMONS_TEMPLATES
    + _SPDX_TEMPLATES
)
