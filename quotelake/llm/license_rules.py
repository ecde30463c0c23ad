"""Detection rules for common software, content and data licenses.

Patterns match whole words in normalized text, which is lowercased with punctuation collapsed to single spaces:
``GPL-2.0`` becomes ``gpl 2 0``. Backticks mark the rule's keyword, a literal that every match contains.
Labels are lowercase SPDX identifiers, or the license family name when the text specifies no version.
"""

from typing import NamedTuple


class Evidence(NamedTuple):
    """An evidence type, with its priority for resolving overlaps and its confidence score."""

    name: str
    priority: int
    confidence: float


DENIAL = Evidence("denial", 7, 0.0)
TAG = Evidence("tag", 6, 1.0)
LICENSE_TEXT = Evidence("wording", 5, 0.95)
LICENSE_URL = Evidence("address", 4, 0.9)
NAME = Evidence("name", 3, 0.85)
FAMILY = Evidence("family", 2, 0.6)
NOTICE = Evidence("notice", 1, 0.4)
# For caller-supplied phrases. They are always reported, and neither suppress nor are suppressed by other matches.
PHRASE = Evidence("phrase", 0, 0.6)


class LicenseRule(NamedTuple):
    """A license detection pattern with its label and evidence type."""

    evidence: Evidence
    label: str
    pattern: str

    @property
    def keyword(self) -> str:
        """The prefilter literal. The regex can be skipped for text that does not contain it."""
        prefix, keyword, suffix = self.pattern.split("`")
        return " " * (prefix == "") + keyword + " " * (suffix == "")

    @property
    def regex(self) -> str:
        """The regular expression, which expects text padded with a space at each end."""
        return f"(?<= )(?:{self.pattern.replace('`', '')})(?= )"


LICENSE_WORD = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
WORD_GAP = r"(?:\S+ ){0,12}?"
ANY_LICENSE = rf"(?:\S+ ){{0,6}}?{LICENSE_WORD}(?: {VERSION_PREFIX}\d)?"
OR_LATER = f"(?:of the {LICENSE_WORD} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
FSF = "(?:as published by the free software foundation )?(?:either )?"
GNU = "(?:gnu )?"
SPDX = "`spdx license identifier`"
CC = "`creativecommons org` licenses"
CC_BY = "`creative commons` attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
OSI = "`opensource org` licenses?"

_SIGNATURES = {
    DENIAL: {
        "none": (
            f"(?:not|never|no longer) (?:licensed|released|distributed|available|published) `under` {ANY_LICENSE}",
            f"`not covered by` {ANY_LICENSE}",
            f"(?:in|not )`compatible with` {ANY_LICENSE}",
            "(?:not|no longer) (?:yet )?in the `public domain`",
        ),
    },
    TAG: {
        "mit-0": (f"{SPDX} mit 0",),
        "mit": (f"{SPDX} mit", "`license osi approved` mit license"),
        "apache-2.0": (f"{SPDX} apache 2 0",),
        "gpl-2.0-or-later": (f"{SPDX} gpl 2 0 or later",),
        "gpl-3.0-or-later": (f"{SPDX} gpl 3 0 or later",),
        "gpl-2.0": (f"{SPDX} gpl 2 0(?: only)?",),
        "gpl-3.0": (f"{SPDX} gpl 3 0(?: only)?",),
        "lgpl-2.1": (f"{SPDX} lgpl 2 1(?: only| or later)?",),
        "lgpl-3.0": (f"{SPDX} lgpl 3 0(?: only| or later)?",),
        "agpl-3.0": (f"{SPDX} agpl 3 0(?: only| or later)?",),
        "bsd-2-clause": (f"{SPDX} bsd 2 clause",),
        "bsd-3-clause": (f"{SPDX} bsd 3 clause",),
        "0bsd": (f"{SPDX} 0bsd",),
        "mpl-2.0": (f"{SPDX} mpl 2 0",),
        "epl-2.0": (f"{SPDX} epl 2 0",),
        "isc": (f"{SPDX} isc",),
        "zlib": (f"{SPDX} zlib",),
        "bsl-1.0": (f"{SPDX} bsl 1 0",),
        "unlicense": (f"{SPDX} unlicense",),
        "cc0-1.0": (f"{SPDX} cc0 1 0",),
    },
    LICENSE_TEXT: {
        "mit": (
            "permission is `hereby granted` free of charge to any person obtaining a copy of this software",
            "this permission notice shall be included in all copies or `substantial portions` of the software",
            f"use of this source code is `governed by` an mit style {LICENSE_WORD}",
        ),
        "apache-2.0": (
            f"licensed to the `apache software foundation` asf under one or more contributor {LICENSE_WORD} agreements",
            "terms and conditions for use `reproduction and distribution` 1 definitions",
        ),
        "bsd": (
            "redistribution and use in `source and binary forms` with or without modification are permitted",
            f"use of this source code is `governed by` a bsd style {LICENSE_WORD}",
        ),
        "bsd-3-clause": (
            f"neither the names? of {WORD_GAP}may be used to `endorse or promote` products derived",
        ),
        "bsd-4-clause": (
            "all `advertising materials` mentioning features or use of this software must display",
        ),
        "isc": (
            "for any purpose with or without fee is `hereby granted` provided that the above copyright notice",
        ),
        "0bsd": (
            "for any purpose with or without fee is `hereby granted` the software is provided",
        ),
        "zlib": (
            "the origin of this software must not be `misrepresented`",
            "altered source versions must be `plainly marked` as such",
        ),
        "bsl-1.0": (
            "to any `person or organization obtaining` a copy of the software and accompanying documentation",
        ),
        "unlicense": (
            "this is free and `unencumbered software` released into the public domain",
        ),
        "cc0-1.0": (
            f"to the extent possible under law {WORD_GAP}`waived all copyright` and related",
        ),
        "gpl-2.0": (
            "the licenses for most software are designed to `take away your freedom` to share and change it",
        ),
        "gpl-3.0": (
            "the gnu general public license is a `free copyleft` license for software and other kinds",
        ),
        "agpl-3.0": (
            "ensure cooperation with the community in the case of `network server software`",
        ),
        "lgpl-3.0": (
            "this version of the gnu `lesser general` public license incorporates the terms and conditions",
        ),
        "gfdl": (
            "with no `invariant sections` no front cover texts and no back cover texts",
        ),
        "mpl-2.0": ("if a `copy of the mpl` was not distributed with this file",),
        "epl": (
            f"the accompanying program is provided under the terms of this `eclipse public` {LICENSE_WORD}",
        ),
        "ofl-1.1": ("to any person obtaining a copy of the `font software`",),
        "postgresql": (
            "for any purpose without fee and `without a written agreement` is hereby granted",
        ),
        "ncsa": ("to `deal with the software` without restriction",),
        "json": ("the software shall be used for `good not evil`",),
        "beerware": ("you think this stuff is worth it you can `buy me a beer`",),
        "fsfap": (
            "copying and distribution of this file with or without modification are `permitted in any medium`",
        ),
        "artistic": ("under the same terms as `perl itself`",),
        "proprietary": (
            f"`unauthori`[sz]ed (?:copying|reproduction|distribution|use) {WORD_GAP}is (?:strictly )?prohibited",
        ),
    },
    LICENSE_URL: {
        "cc-by-nc-sa": (f"{CC} by nc sa",),
        "cc-by-nc-nd": (f"{CC} by nc nd",),
        "cc-by-nc": (f"{CC} by nc",),
        "cc-by-sa": (f"{CC} by sa",),
        "cc-by-nd": (f"{CC} by nd",),
        "cc-by": (f"{CC} by",),
        "cc0-1.0": ("`creativecommons org` publicdomain zero",),
        "public-domain": ("`creativecommons org` publicdomain mark",),
        "apache-2.0": ("`apache org` licenses license 2 0", f"{OSI} apache 2 0"),
        "mit": (f"{OSI} mit(?: license)?", "`choosealicense com` licenses mit"),
        "bsd-2-clause": (f"{OSI} bsd 2 clause",),
        "bsd-3-clause": (f"{OSI} bsd 3 clause",),
        "isc": (f"{OSI} isc",),
        "gpl-2.0": ("`gnu org` licenses (?:old licenses )?gpl 2 0",),
        "gpl-3.0": ("`gnu org` licenses gpl 3 0",),
        "gpl": ("`gnu org` (?:licenses|copyleft) gpl",),
        "lgpl": ("`gnu org` (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)",),
        "agpl-3.0": ("`gnu org` licenses agpl(?: 3 0)?",),
        "gfdl": ("`gnu org` (?:licenses|copyleft) fdl",),
        "mpl-2.0": ("`mozilla org` (?:en us )?mpl 2 0",),
        "epl-1.0": ("`eclipse org` legal epl v10",),
        "epl-2.0": ("`eclipse org` legal epl (?:2 0|v20)",),
        "bsl-1.0": ("`boost org` license 1 0",),
        "unlicense": ("`unlicense org`",),
        "odbl-1.0": ("`opendatacommons org` licenses odbl",),
        "ofl-1.1": ("`sil org` ofl",),
        "ogl": (f"`nationalarchives gov uk` doc open government {LICENSE_WORD}",),
    },
    NAME: {
        "agpl-3.0": (
            f"{GNU}`affero` (?:general public {LICENSE_WORD}|gpl) {FSF}{VERSION_PREFIX}3(?: 0)?",
            f"{GNU}`agpl` ?{VERSION_PREFIX}3(?: 0)?",
        ),
        "lgpl-2.0": (
            f"{GNU}`library general` public {LICENSE_WORD} {FSF}{VERSION_PREFIX}2(?: 0)?",
            f"{GNU}`lgpl` ?{VERSION_PREFIX}2(?: 0)?",
        ),
        "lgpl-2.1": (
            f"{GNU}`lesser general` public {LICENSE_WORD} {FSF}{VERSION_PREFIX}2 1",
            f"{GNU}`lgpl` ?{VERSION_PREFIX}2 1",
        ),
        "lgpl-3.0": (
            f"{GNU}`lesser general` public {LICENSE_WORD} {FSF}{VERSION_PREFIX}3(?: 0)?",
            f"{GNU}`lgpl` ?{VERSION_PREFIX}3(?: 0)?",
        ),
        "gpl-2.0-or-later": (
            f"(?:gnu|the) `general public` {LICENSE_WORD} {FSF}{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
            f"{GNU}`gpl` ?{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
        ),
        "gpl-3.0-or-later": (
            f"(?:gnu|the) `general public` {LICENSE_WORD} {FSF}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
            f"{GNU}`gpl` ?{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
        ),
        "gpl-1.0": (
            f"{GNU}`general public` {LICENSE_WORD} {FSF}(?:version |v ?)1(?: 0)?",
        ),
        "gpl-2.0": (
            f"{GNU}`general public` {LICENSE_WORD} {FSF}{VERSION_PREFIX}2(?: 0)?",
            f"version 2 of the gnu `general public` {LICENSE_WORD}",
            f"{GNU}`gpl` ?{VERSION_PREFIX}2(?: 0)?",
        ),
        "gpl-3.0": (
            f"{GNU}`general public` {LICENSE_WORD} {FSF}{VERSION_PREFIX}3(?: 0)?",
            f"version 3 of the gnu `general public` {LICENSE_WORD}",
            f"{GNU}`gpl` ?{VERSION_PREFIX}3(?: 0)?",
        ),
        "gfdl-1.2": (f"{GNU}`free documentation` {LICENSE_WORD} {VERSION_PREFIX}1 2",),
        "gfdl-1.3": (
            f"{GNU}`free documentation` {LICENSE_WORD} {VERSION_PREFIX}1 3",
            f"`gfdl` {VERSION_PREFIX}1 3",
        ),
        "apache-1.1": (f"`apache` (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 1",),
        "apache-2.0": (
            f"`apache` (?:software |public )?{LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",
            f"`apache` {VERSION_PREFIX}2(?: 0)? {LICENSE_WORD}d?",
            f"(?:under|{LICENSE_WORD}) (?:the )?`apache` {VERSION_PREFIX}2(?: 0)?",
        ),
        "mit-0": ("`mit no attribution`",),
        "mit": (
            "under (?:the )?(?:terms of the )?`mit licen`[sc]e",
            "`mit licen`[sc]ed",
            "licen[sc]ed `under mit`",
            f"`expat` {LICENSE_WORD}",
        ),
        "x11": (f"`x11` {LICENSE_WORD}",),
        "bsd-2-clause": (
            "`bsd` (?:2|two) clause",
            "(?:2|two) clause `bsd`",
            f"(?:simplified |free)`bsd` {LICENSE_WORD}",
        ),
        "bsd-3-clause": (
            "`bsd` (?:3|three) clause",
            "(?:3|three) clause `bsd`",
            f"(?:new|modified|revised) `bsd` {LICENSE_WORD}",
        ),
        "bsd-4-clause": ("`bsd` (?:4|four) clause", f"original `bsd` {LICENSE_WORD}"),
        "0bsd": ("`bsd` zero clause", "zero clause `bsd`"),
        "isc": (f"`isc` {LICENSE_WORD}",),
        "mpl-1.1": (
            f"`mozilla public` {LICENSE_WORD} {VERSION_PREFIX}1 1",
            f"`mpl` ?{VERSION_PREFIX}1 1",
        ),
        "mpl-2.0": (
            f"`mozilla public` {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",
            f"`mpl` ?{VERSION_PREFIX}2 0",
        ),
        "epl-1.0": (
            f"`eclipse public` {LICENSE_WORD} {VERSION_PREFIX}1 0",
            f"`epl` ?{VERSION_PREFIX}1 0",
        ),
        "epl-2.0": (
            f"`eclipse public` {LICENSE_WORD} {VERSION_PREFIX}2 0",
            f"`epl` ?{VERSION_PREFIX}2 0",
        ),
        "cpl-1.0": (f"`common public` {LICENSE_WORD}",),
        "cddl": (
            f"`common development` and distribution {LICENSE_WORD}",
            f"`cddl` {VERSION_PREFIX}1 [01]",
        ),
        "eupl-1.1": (
            f"`european union public` {LICENSE_WORD} {VERSION_PREFIX}1 1",
            f"`eupl` {VERSION_PREFIX}1 1",
        ),
        "eupl-1.2": (
            f"`european union public` {LICENSE_WORD} {VERSION_PREFIX}1 2",
            f"`eupl` {VERSION_PREFIX}1 2",
        ),
        "artistic-1.0": (f"`artistic` {LICENSE_WORD} {VERSION_PREFIX}1 0",),
        "artistic-2.0": (f"`artistic` {LICENSE_WORD} {VERSION_PREFIX}2 0",),
        "afl": (f"`academic free` {LICENSE_WORD}",),
        "osl": (f"`open software` {LICENSE_WORD} {VERSION_PREFIX}[123]",),
        "ecl-2.0": (f"`educational community` {LICENSE_WORD}",),
        "bsl-1.0": (f"`boost software` {LICENSE_WORD}",),
        "busl-1.1": (f"`business source` {LICENSE_WORD}", "`busl` 1 1"),
        "sspl-1.0": (
            f"`server side public` {LICENSE_WORD}",
            f"`sspl` ?{VERSION_PREFIX}1(?: 0)?",
        ),
        "elastic-2.0": (f"`elastic` {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",),
        "ms-pl": (f"`microsoft public` {LICENSE_WORD}",),
        "ms-rl": (f"`microsoft reciprocal` {LICENSE_WORD}",),
        "upl-1.0": (f"`universal permissive` {LICENSE_WORD}",),
        "psf-2.0": (f"`python software foundation` {LICENSE_WORD}",),
        "php-3.01": (f"`php` {LICENSE_WORD} {VERSION_PREFIX}3 01",),
        "postgresql": (f"`postgresql` {LICENSE_WORD}",),
        "openssl": (f"`openssl` {LICENSE_WORD}",),
        "ncsa": (f"`ncsa` open source {LICENSE_WORD}",),
        "zlib": (f"`zlib` (?:libpng )?{LICENSE_WORD}",),
        "lppl": (f"`latex project public` {LICENSE_WORD}",),
        "cecill": (f"`cecill`(?: [bc])? {LICENSE_WORD}", f"{LICENSE_WORD} `cecill`"),
        "mulanpsl-2.0": (f"`mulan` ?psl {VERSION_PREFIX}2",),
        "blueoak-1.0.0": (f"`blue oak model` {LICENSE_WORD}",),
        "polyform-noncommercial": (f"`polyform` {NC}",),
        "commons-clause": (f"`commons clause` {LICENSE_WORD} condition",),
        "openrail": ("(?:creativeml|bigscience|bigcode) `open` ?rail",),
        "wtfpl": ("`wtfpl`",),
        "unlicense": ("the `unlicense`",),
        "ofl-1.1": (f"(?:sil )?`open font` {LICENSE_WORD}", "`ofl` 1 1"),
        "odbl-1.0": (f"`open database` {LICENSE_WORD}", "`odbl`"),
        "odc-by-1.0": (f"`open data commons` attribution {LICENSE_WORD}", "`odc by`"),
        "pddl-1.0": (f"`public domain` dedication and {LICENSE_WORD}",),
        "cdla": (
            f"`community data` {LICENSE_WORD} agreement",
            "`cdla` (?:permissive|sharing)",
        ),
        "ogl": (f"`open government` {LICENSE_WORD}",),
        "etalab-2.0": ("`licence ouverte`",),
        "dl-de": ("`datenlizenz deutschland`",),
        "lal": (f"`free art` {LICENSE_WORD}", "licence `art libre`"),
        "cc0-1.0": ("`cc0`(?: 1 0)?(?: universal)?", "`creative commons` zero"),
        "cc-by-nc-sa": ("`cc by` nc sa", f"{CC_BY} {NC} {SA}"),
        "cc-by-nc-nd": ("`cc by` nc nd", f"{CC_BY} {NC} {ND}"),
        "cc-by-nc": (
            "`cc by` nc",
            f"{CC_BY} {NC}",
            "`namensnennung` nicht ?kommerziell",
            "attribution pas d.`utilisation commerciale`",
            "(?:atribución|reconocimiento) no ?`comercial`",
        ),
        "cc-by-sa": (
            "`cc by` sa",
            f"{CC_BY} {SA}",
            "`namensnennung` weitergabe unter gleichen bedingungen",
            "attribution `partage dans les` mêmes conditions",
            "(?:atribución|reconocimiento) `compartir` ?igual",
        ),
        "cc-by-nd": (
            "`cc by` nd",
            f"{CC_BY} {ND}",
            "`namensnennung` keine bearbeitung(?:en)?",
        ),
        "cc-by": ("`cc by` [1-4] [05]", f"`cc by` {LICENSE_WORD}", CC_BY),
    },
    FAMILY: {
        "agpl": (
            f"{GNU}`affero` (?:general public {LICENSE_WORD}|gpl)",
            f"{GNU}`agpl`",
        ),
        "lgpl": (
            f"{GNU}(?:lesser|library) `general public` {LICENSE_WORD}",
            f"{GNU}`lgpl`",
        ),
        "gpl": (
            f"{GNU}`general public` {LICENSE_WORD}",
            f"`gnu public` {LICENSE_WORD}",
            "(?:gnu|under the) `gpl`",
            f"`gpl` {LICENSE_WORD}d?",
            "`licence publique` générale",
            "`licencia pública` general",
        ),
        "gfdl": (f"{GNU}`free documentation` {LICENSE_WORD}", "`gfdl`"),
        "apache": (f"`apache` (?:software )?{LICENSE_WORD}",),
        "mit": ("`mit licen`[sc]e", "licen(?:se|ce|cia) `mit`"),
        "bsd": (f"`bsd` (?:style )?{LICENSE_WORD}d?",),
        "mpl": (f"`mozilla public` {LICENSE_WORD}",),
        "epl": (f"`eclipse public` {LICENSE_WORD}",),
        "eupl": (f"`european union public` {LICENSE_WORD}",),
        "artistic": (f"(?:perl|under the) `artistic` {LICENSE_WORD}",),
        "creative-commons": ("`creative commons`",),
        "public-domain": (
            "(?:in|into|to) the `public domain`",
            "`gemeinfrei`",
            "dans le `domaine public`",
            "de `dominio público`",
        ),
    },
    NOTICE: {
        "all-rights-reserved": (
            "all `rights reserved`",
            "alle `rechte vorbehalten`",
            "tous `droits réservés`",
            "todos los `derechos reservados`",
            "tutti i `diritti` (?:sono )?riservati",
            "todos os `direitos reservados`",
            "alle `rechten voorbehouden`",
        ),
        "proprietary": (
            "`proprietary` and confidential",
            "confidential and `proprietary`",
            f"`end user` {LICENSE_WORD} agreement",
            r"no part of this \S+ may be `reproduced`",
            f"may not be `reproduced` {WORD_GAP}without {WORD_GAP}(?:permission|consent)",
        ),
        "non-commercial": (
            "for (?:personal (?:and )?)?non ?`commercial` (?:use|purposes) only",
            "not for `commercial` use",
        ),
        "research-only": (
            "for (?:academic|research|educational) (?:use|purposes) `only`",
        ),
    },
}

RULES = tuple(
    LicenseRule(evidence, label, pattern)
    for evidence, patterns_by_label in _SIGNATURES.items()
    for label, patterns in patterns_by_label.items()
    for pattern in patterns
)
