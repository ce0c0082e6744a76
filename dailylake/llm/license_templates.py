"""Templates for matching common licence texts and licence notices.

``[...]`` is an optional group and may nest, ``(one|other)`` is an alternation, and ``<name:N>`` is
a placeholder for one to N words. Case and punctuation are ignored in both templates and input.
"""

from dataclasses import dataclass

# Confidence that a text is covered by the licence, by type of match.
MENTION, NOTICE, FULL_TEXT = 0.5, 0.9, 1.0


@dataclass(frozen=True)
class Template:
    """A pattern that assigns ``label`` to any text it matches."""

    label: str
    confidence: float
    markup: str


MENTION_TEMPLATES = (
    Template("cc-by", MENTION, "CC BY"),
    Template("gpl", MENTION, "General Public License"),
    Template("reserved", MENTION, "All rights reserved"),
)

_LICENSED_UNDER = "(licensed|released|distributed|published|available) under [the terms of] [the|a|an]"
_LICENSE = "(License|Licence)"
# Creative Commons licence conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "nc": "(NC|NonCommercial|Non-Commercial)",
    "nd": "(ND|NoDerivatives|NoDerivs|No Derivatives)",
    "sa": "(SA|ShareAlike|Share-Alike)",
}


def _creative_commons_template(*conditions: str) -> Template:
    conditions_markup = " ".join(_CC_CONDITIONS[condition] for condition in conditions)
    # Require a trailing version or "License"; otherwise stricter licences would also match.
    markup = (
        f"{_LICENSED_UNDER} (CC BY|Creative Commons Attribution) {conditions_markup} "
        f"((1|2|3|4).0|2.5|[International] {_LICENSE})"
    )
    return Template("-".join(["cc-by", *conditions]), NOTICE, markup)


def _gnu_templates(
    label: str, name: str, abbreviation: str, version: str
) -> list[Template]:
    version_markup = f"((version|v) {version}|v{version}|{version})"
    notice = f"{_LICENSED_UNDER} [GNU] (({name}|{abbreviation}) {version_markup}|{abbreviation}v{version})"
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{name} as published by the Free Software Foundation, [either] version {version}"
    )
    return [Template(label, NOTICE, notice), Template(label, FULL_TEXT, header)]


_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
    [<bullet:1>] Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer.
    [<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_THIRD_CLAUSE = """
    [<bullet:1>] Neither the name of <holder:12> nor the names of (its|their) contributors may be
    used to endorse or promote products derived from this software without specific prior
    written permission."""
_BSD_DISCLAIMER = ' THIS SOFTWARE IS PROVIDED BY <holder:12> "AS IS"'
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12>,
    to deal in the <work:3> without restriction, including without limitation the rights to use,
    copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the <work:3>, and
    to permit persons to whom the <work:3> (is|are) furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice [including the next
    paragraph] shall be included in all copies or substantial portions of the"""
_ISC_GRANT = """
    Permission to use, copy, modify, and [or] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""

LICENSE_TEMPLATES = (
    Template("mit", NOTICE, f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("mit", FULL_TEXT, _MIT_GRANT),
    Template("isc", NOTICE, f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    Template("isc", FULL_TEXT, _ISC_GRANT),
    Template(
        "bsd-2-clause",
        NOTICE,
        f"{_LICENSED_UNDER} (BSD 2-Clause|2-Clause BSD|Simplified BSD)",
    ),
    Template("bsd-2-clause", FULL_TEXT, _BSD_CLAUSES + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", NOTICE, f"{_LICENSED_UNDER} (BSD 3-Clause|3-Clause BSD|New BSD)"
    ),
    Template(
        "bsd-3-clause", FULL_TEXT, _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER
    ),
    Template(
        "apache-2.0",
        NOTICE,
        f"{_LICENSED_UNDER} Apache [Software] [{_LICENSE}] ([Version|v] 2|v2)",
    ),
    Template(
        "mpl-2.0",
        NOTICE,
        f"({_LICENSED_UNDER}|subject to the terms of the) (Mozilla Public {_LICENSE}|MPL) [v|Version] 2.0",
    ),
    *_gnu_templates("gpl-2.0", "General Public License", "GPL", "2"),
    *_gnu_templates("gpl-3.0", "General Public License", "GPL", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser General Public License", "LGPL", "2.1"),
    *_gnu_templates("lgpl-3.0", "Lesser General Public License", "LGPL", "3"),
    *_gnu_templates("agpl-3.0", "Affero General Public License", "AGPL", "3"),
    _creative_commons_template(),
    _creative_commons_template("sa"),
    _creative_commons_template("nd"),
    _creative_commons_template("nc"),
    _creative_commons_template("nc", "sa"),
    _creative_commons_template("nc", "nd"),
    Template("cc0", NOTICE, f"{_LICENSED_UNDER} (CC0|Creative Commons (CC0|Zero))"),
    Template(
        "unlicense",
        FULL_TEXT,
        "free and unencumbered software released into the public domain",
    ),
)
