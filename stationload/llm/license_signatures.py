"""License signature patterns, in descending order of confidence.

Patterns match lowercase text with punctuation normalized to single spaces, so "GPL-3.0" becomes
`gpl 3 0`. Each pattern must begin with a literal word. Labels follow the SPDX identifiers when the
text specifies a version, and use the license family otherwise.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license label, the regex that detects it, and the confidence of a match, from 0 to 1."""

    label: str
    pattern: str
    confidence: float


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?later"
_GPL = f"general public {_LICENSE}"
_FSF = (
    f"(?:as published by the free software foundation )?(?:either )?{_VERSION_PREFIX}"
)
_OF_THE_LICENSE = f"(?: of the {_LICENSE})?"
_GRANTED = "permission is hereby granted free of charge to any person"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_VERSION = "(?: [1-4] [05])?"

# Phrases from license texts and their standard notices.
_LICENSE_TEXTS = (
    ("mit", f"{_GRANTED} obtaining a copy"),
    ("bsl-1.0", f"{_GRANTED} or organization obtaining"),
    ("ofl", f"{_GRANTED} obtaining a copy of the font"),
    (
        "isc",
        "permission to use copy modify and (?:or )?distribute this software for any purpose",
    ),
    (
        "hpnd",
        "permission to use copy modify and distribute this software and its documentation",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software for any purpose including",
    ),
    ("gfdl", "permission is granted to copy distribute and or modify this document"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-4-clause",
        "advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause",
        "endorse or promote products derived from this software without specific",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation (?:asf )?under one or more",
    ),
    (
        "mpl-2.0",
        "source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    ("unlicense", "unencumbered software released into the public domain"),
    ("cc0-1.0", "waived all copyright and related or neighbou?ring rights"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted",
    ),
    ("json", "software shall be used for good not evil"),
    ("beerware", "buy me a beer in return"),
    ("blessing", "disclaims copyright to this source code in place of a legal notice"),
    (
        "ogl-uk",
        "contains public sector information licensed under the open government licence",
    ),
    ("proprietary", "unauthorized copying of this file"),
    ("proprietary", "unauthorised copying of this file"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    (
        "all-rights-reserved",
        "reproduced stored in a retrieval system or transmitted in any form",
    ),
    (
        "no-ai-training",
        "text and data mining (?:rights )?(?:is|are) (?:prohibited|reserved)",
    ),
    (
        "no-ai-training",
        "may not be used (?:to train|for training) (?:ai|artificial intelligence)",
    ),
)

# URLs where the licenses are published.
_LICENSE_URLS = (
    ("cc-by-nc-nd", f"creativecommons org licenses by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"creativecommons org licenses by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"creativecommons org licenses by nc{_CC_VERSION}"),
    ("cc-by-nd", f"creativecommons org licenses by nd{_CC_VERSION}"),
    ("cc-by-sa", f"creativecommons org licenses by sa{_CC_VERSION}"),
    ("cc-by", f"creativecommons org licenses by{_CC_VERSION}"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl", "gnu org licenses (?:old licenses )?lgpl"),
    ("gpl", "gnu org (?:licenses|copyleft) (?:old licenses )?gpl"),
    ("gfdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource org licenses? mit"),
    ("isc", "opensource org licenses? isc"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("mpl-2.0", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
    ("ofl", "sil org ofl"),
    ("lppl", "latex project org lppl"),
    ("ogl-uk", "nationalarchives gov uk doc open government licence"),
)

# Names and identifiers that specify the version or variant.
_EXACT_NAMES = (
    ("agpl-3.0-or-later", f"affero {_GPL} {_FSF}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("agpl-3.0", f"affero {_GPL} {_FSF}3(?: 0)?"),
    ("agpl-3.0-or-later", f"agpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("agpl-3.0", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3"),
    ("lgpl-3.0-or-later", f"lesser {_GPL} {_FSF}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("lgpl-3.0", f"lesser {_GPL} {_FSF}3(?: 0)?"),
    ("lgpl-2.1-or-later", f"lesser {_GPL} {_FSF}2 1{_OF_THE_LICENSE} {_OR_LATER}"),
    ("lgpl-2.1", f"lesser {_GPL} {_FSF}2 1"),
    ("lgpl-2.0", f"library {_GPL} {_FSF}2(?: 0)?"),
    ("lgpl-3.0-or-later", f"lgpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("lgpl-3.0", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1-or-later", f"lgpl {_VERSION_PREFIX}2 1 {_OR_LATER}"),
    ("lgpl-2.1", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgplv3"),
    ("lgpl-2.1", "lgplv2 1"),
    ("gpl-3.0-or-later", f"{_GPL} {_FSF}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-3.0", f"{_GPL} {_FSF}3(?: 0)?"),
    ("gpl-2.0-or-later", f"{_GPL} {_FSF}2(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-2.0", f"{_GPL} {_FSF}2(?: 0)?"),
    ("gpl-1.0", f"{_GPL} version 1(?: 0)?"),
    ("gpl-3.0-or-later", f"gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-3.0", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", f"gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gplv3"),
    ("gpl-2.0", "gplv2"),
    ("gfdl-1.3", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", f"gfdl {_VERSION_PREFIX}1 3"),
    ("apache-2.0", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-1.1", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2.0", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("mit-0", "spdx license identifier mit 0"),
    ("mit", "spdx license identifier mit"),
    ("isc", "spdx license identifier isc"),
    ("zlib", "spdx license identifier zlib"),
    ("mit-0", "mit no attribution"),
    ("0bsd", "0bsd"),
    ("0bsd", f"bsd zero clause(?: {_LICENSE})?"),
    ("bsd-4-clause", "bsd (?:4|four) clause"),
    ("bsd-3-clause-clear", "bsd 3 clause clear"),
    ("bsd-3-clause", "bsd (?:3|three) clause"),
    ("bsd-2-clause-patent", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd (?:2|two) clause"),
    ("bsd-3-clause", f"revised bsd {_LICENSE}"),
    ("bsd-3-clause", f"modified bsd {_LICENSE}"),
    ("bsd-2-clause", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("mpl-2.0", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2.0", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", f"epl {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 2"),
    ("eupl-1.2", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", f"eupl {_VERSION_PREFIX}1 1"),
    ("cddl-1.1", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1.0", f"cddl {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("afl-3.0", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("osl-3.0", f"osl {_VERSION_PREFIX}3 0"),
    ("ecl-2.0", f"educational community {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("bsl-1.0", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("busl-1.1", f"busl {_VERSION_PREFIX}1 1"),
    ("sspl-1.0", f"sspl {_VERSION_PREFIX}1(?: 0)?"),
    ("elastic-2.0", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("ofl-1.1", f"sil open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", f"ofl {_VERSION_PREFIX}1 1"),
    ("lppl-1.3c", f"lppl {_VERSION_PREFIX}1 3c"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
    ("cecill-2.1", f"cecill {_VERSION_PREFIX}2 1"),
    (
        "mulanpsl-2.0",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("blueoak-1.0.0", f"oak model {_LICENSE}"),
    ("cdla-permissive", f"cdla permissive(?: {_VERSION_PREFIX}[12] 0)?"),
    ("cdla-sharing", f"cdla sharing(?: {_VERSION_PREFIX}1 0)?"),
    ("polyform-noncommercial", f"polyform {_NC}"),
    ("polyform-small-business", "polyform small business"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", f"{_CC} {_NC}{_CC_VERSION}"),
    ("cc-by-nd", f"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-sa", f"{_CC} {_SA}{_CC_VERSION}"),
    ("cc-by", f"{_CC}{_CC_VERSION}"),
    ("cc-by-nc-nd", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", f"cc by sa{_CC_VERSION}"),
    ("cc-by", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc0-1.0", "creative commons (?:zero|cc0)"),
    ("cc0-1.0", "cc0"),
    (
        "cc-by-nc-sa",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc-nd", "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?"),
    ("cc-by-nc", "namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by", "namensnennung [1-4] 0"),
    ("cc-by-nc-sa", "attribution pas d utilisation commerciale partage dans les mêmes"),
    ("cc-by-nc", "attribution pas d utilisation commerciale"),
    ("cc-by-sa", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc-sa", "atribución no ?comercial compartir ?igual"),
    ("cc-by-nc", "atribución no ?comercial"),
    ("cc-by-sa", "atribución compartir ?igual"),
    ("dl-de-by-2.0", f"datenlizenz deutschland namensnennung {_VERSION_PREFIX}2 0"),
    ("etalab-2.0", f"licence ouverte (?:open licence )?{_VERSION_PREFIX}2 0"),
)

# License names without a version.
_FAMILY_NAMES = (
    ("agpl", f"affero (?:{_GPL}|gpl)"),
    ("agpl", "gnu agpl"),
    ("lgpl", f"lesser (?:gnu )?(?:{_GPL}|gpl)"),
    ("lgpl", f"library {_GPL}"),
    ("lgpl", "gnu lgpl"),
    ("gpl", "general public license"),
    ("gpl", "general public licence"),
    ("gpl", f"gnu (?:gpl|public {_LICENSE})"),
    ("gfdl", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("apache", "apache license"),
    ("apache", f"apache (?:licence|licensed|software {_LICENSE})"),
    ("mit", "mit license"),
    ("mit", f"mit (?:licence|licensed|style {_LICENSE})"),
    ("mit", f"expat {_LICENSE}"),
    ("mit", "licencia mit"),
    ("x11", f"x11 {_LICENSE}"),
    ("isc", f"isc {_LICENSE}"),
    ("bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("mpl", f"mozilla public {_LICENSE}"),
    ("npl", f"netscape public {_LICENSE}"),
    ("epl", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", f"eclipse distribution {_LICENSE}"),
    ("cpl", f"common public {_LICENSE}"),
    ("cpal", f"common public attribution {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE}"),
    ("ipl", f"ibm public {_LICENSE}"),
    ("eupl", f"european union public {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", f"apple public source {_LICENSE}"),
    ("upl", f"universal permissive {_LICENSE}"),
    ("afl", f"academic free {_LICENSE}"),
    ("artistic", f"perl artistic {_LICENSE}"),
    ("psf", f"python software foundation {_LICENSE}"),
    ("php", f"php {_LICENSE}"),
    ("ruby", f"ruby {_LICENSE}"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("oldap", f"openldap public {_LICENSE}"),
    ("ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa", "nasa open source agreement"),
    ("zpl", f"zope public {_LICENSE}"),
    ("sleepycat", f"sleepycat {_LICENSE}"),
    ("w3c", f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("lppl", f"latex project public {_LICENSE}"),
    ("ofl", f"sil open font {_LICENSE}"),
    ("busl", f"business source {_LICENSE}"),
    ("sspl", f"server side public {_LICENSE}"),
    ("commons-clause", f"commons clause (?:{_LICENSE}|restriction)"),
    ("hippocratic", f"hippocratic {_LICENSE}"),
    ("odbl", f"open database {_LICENSE}"),
    ("odbl", "odbl"),
    ("odc-by", f"open data commons attribution {_LICENSE}"),
    ("pddl", f"public domain dedication and {_LICENSE}"),
    ("osl", f"open software {_LICENSE}"),
    ("opl", f"open publication {_LICENSE}"),
    ("ogl-canada", "open government licence canada"),
    ("ogl-uk", "open government licence"),
    ("openrail", "creativeml open ?rail"),
    ("openrail", f"responsible ai {_LICENSE}"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
    ("cc", f"creative commons (?:{_LICENSE}|lizenz)"),
)

# Short names that only match after a declaration prefix, as in "License: MIT".
_SHORT_NAMES = (
    ("apache-2.0", f"apache {_VERSION_PREFIX}2(?: 0)?"),
    ("mit", "mit"),
    ("isc", "isc"),
    ("bsd", "bsd"),
    ("agpl", "agpl"),
    ("lgpl", "lgpl"),
    ("gpl", "gpl"),
    ("mpl", "mpl"),
)
_DECLARATIONS = tuple(
    (label, prefix + name)
    for prefix in (
        "license ",
        "licence ",
        "licensed under (?:the )?",
        "released under (?:the )?",
    )
    for label, name in _SHORT_NAMES
)

# Rights statements that do not name a license.
_STATEMENTS = (
    ("all-rights-reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "alle rechten voorbehouden"),
    ("all-rights-reserved", "tous droits réservés"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "wszelkie prawa zastrzeżone"),
    ("public-domain", "released (?:in)?to the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("public-domain", "placed in(?:to)? the public domain"),
    ("non-commercial", "noncommercial (?:use|purposes) only"),
    ("non-commercial", "non commercial (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial use is (?:strictly )?(?:prohibited|not permitted|forbidden)",
    ),
    ("proprietary", f"end user {_LICENSE} agreement"),
)

SIGNATURES = tuple(
    Signature(label, pattern, confidence)
    for confidence, group in (
        (1.0, _LICENSE_TEXTS),
        (0.95, _LICENSE_URLS),
        (0.9, _EXACT_NAMES),
        (0.7, _FAMILY_NAMES),
        (0.6, _DECLARATIONS),
        (0.5, _STATEMENTS),
    )
    for label, pattern in group
)
