"""Text templates for detecting license declarations."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license phrase and its label. Matching ignores case and punctuation.

    A span matches if ``1 - word edit distance / template word count`` is at least
    ``min_similarity``.
    """

    label: str
    wording: str
    min_similarity: float = 1.0


# Short phrases that identify the three most common licenses.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Additional license names, which must match word for word.
_NAME_TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl-2", "Mozilla Public License, version 2"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
)

# Openings of standard license notices, fuzzy-matched because they are often slightly reworded.
_NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.8,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        0.9,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.8,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.8,
    ),
    Template(
        "gpl-family",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = (*BASE_PHRASES, *_NAME_TEMPLATES, *_NOTICE_TEMPLATES)
