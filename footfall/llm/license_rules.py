"""Detection rules for licenses and rights statements.

Patterns match whole words in normalized text, where A-Z is lowercased and ASCII punctuation is collapsed to one
space, so ``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. A rule's keyword is a word that appears in all its matches.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. Overlaps are resolved by higher ``priority``, then enclosing span, then earlier rule."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False


_LICENSE = "licen[sc]e"
_VERSION = "(?:version |ver |v ?)?"
_OR_LATER = (
    "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)"
)
_GPL = f"general public {_LICENSE}(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
_PLAIN_GPL = f"(?:gnu )?(?<!lesser )(?<!library )(?<!affero ){_GPL}"
_SPDX = "spdx license identifier"
_CC = "creative commons attribution"
_CC_SITE = "creativecommons org"
_OSI_SITE = "opensource org licenses?"
_GNU_SITE = "gnu org (?:licenses|copyleft)(?: old licenses)?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

# SPDX tags and URLs that unambiguously identify a license.
_IDENTIFIER_RULES = [
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("afl-3.0", "spdx", f"{_SPDX} afl 3 0"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "spdx", f"{_SPDX} apache 1 1"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{_SPDX} artistic 2 0"),
    ("boost-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("busl-1.1", "spdx", f"{_SPDX} busl 1 1"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("cddl", "spdx", f"{_SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx", f"{_SPDX} eupl 1 [012]"),
    ("gfdl", "spdx", f"{_SPDX} gfdl 1 [123]"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mpl-1.1", "spdx", f"{_SPDX} mpl 1 1"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("ms-pl", "spdx", f"{_SPDX} ms pl"),
    ("ncsa", "spdx", f"{_SPDX} ncsa"),
    ("ofl", "spdx", f"{_SPDX} ofl 1 [01]"),
    ("postgresql", "spdx", f"{_SPDX} postgresql"),
    ("psf", "spdx", f"{_SPDX} (?:psf|python) 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("upl-1.0", "spdx", f"{_SPDX} upl 1 0"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} licenses by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} licenses by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} licenses by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} licenses by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} licenses by sa"),
    ("cc-by", "creativecommons", f"{_CC_SITE} licenses by"),
    ("cc0", "creativecommons", f"{_CC_SITE} publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        f"{_CC_SITE} (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", f"{_OSI_SITE} apache ?2 0"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("mit", "opensource", f"{_OSI_SITE} mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("agpl-3.0", "gnu", f"{_GNU_SITE} agpl(?: 3 0)?"),
    ("gfdl", "gnu", f"{_GNU_SITE} fdl"),
    ("gpl-2.0", "gnu", f"{_GNU_SITE} gpl 2 0"),
    ("gpl-3.0", "gnu", f"{_GNU_SITE} gpl 3 0"),
    ("lgpl-2.1", "gnu", f"{_GNU_SITE} lgpl 2 1"),
    ("lgpl-3.0", "gnu", f"{_GNU_SITE} lgpl 3 0"),
    ("boost-1.0", "boost", "boost org license 1 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("unlicense", "unlicense", "unlicense org"),
    ("in-copyright", "rightsstatements", "rightsstatements org (?:vocab|page) inc"),
    (
        "public-domain",
        "rightsstatements",
        "rightsstatements org (?:vocab|page) (?:noc us|nkc)",
    ),
]

# Excerpts from the license texts.
_LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "boost-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "isc",
        "fee",
        "to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom to share",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "is a free copyleft license for software and other kinds of works(?! specifically)",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-3.0",
        "incorporates",
        f"incorporates the terms and conditions of version 3 of the gnu {_GPL}",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy (?:and or distribute|distribute and modify) it",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights to this (?:software|work)",
    ),
    (
        "public-domain",
        "disclaims",
        "the authors? disclaims copyright to this source code",
    ),
    (
        "public-domain",
        "government",
        "is a work of the (?:u s|us|united states) (?:federal )?government",
    ),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    ("artistic", "perl", "under the same terms as perl (?:5 )?itself"),
    ("ruby", "ruby", "under the same terms (?:as|of) ruby"),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    (
        "cc-by-nc",
        "reproduction",
        f"permits (?:any |unrestricted )?{_NC} (?:re ?)?use distribution and reproduction",
    ),
    (
        "reserved",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    ("proprietary", "secrets", "contains (?:valuable )?trade secrets (?:and|of)"),
]

# Licenses named in full, or with their version or variant.
_NOTICE_RULES = [
    ("agpl-3.0", "affero", f"(?:gnu )?affero {_GPL} {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-2.0", "library", f"(?:gnu )?library {_GPL}"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl)"),
    ("gpl-3.0-or-later", "general", f"{_PLAIN_GPL} {_VERSION}3(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION}3(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {_OR_LATER}"),
    ("gpl-3.0", "general", f"{_PLAIN_GPL} {_VERSION}3(?: 0)?"),
    ("gpl-3.0", "general", f"version 3 of the {_PLAIN_GPL}"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0-or-later", "general", f"{_PLAIN_GPL} {_VERSION}2(?: 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION}2(?: 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {_OR_LATER}"),
    ("gpl-2.0", "general", f"{_PLAIN_GPL} {_VERSION}2(?: 0)?"),
    ("gpl-2.0", "general", f"version 2 of the {_PLAIN_GPL}"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-1.0", "general", f"{_PLAIN_GPL} {_VERSION}1(?: 0)?"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}|under(?: the)?) apache {_VERSION}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit", "mit", f"mit (?:style |x11 |expat )?(?:{_LICENSE}d?|lizenz)"),
    (
        "mit",
        "mit",
        "(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit",
    ),
    ("mit", "mit", f"(?:{_LICENSE}|licencia|licenza) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("0bsd", "bsd", "(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    ("bsd-2-clause", "bsd", "(?:two|2) clause bsd|bsd (?:two|2) clause"),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", "(?:three|3) clause bsd|bsd (?:three|3) clause"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:four|4) clause bsd|bsd (?:four|4) clause|original bsd {_LICENSE}",
    ),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE} isc"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} (?:mpl )?{_VERSION}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} (?:mpl )?{_VERSION}1 1"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION}1 1"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} (?:epl )?{_VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} (?:epl )?{_VERSION}1(?: 0)?"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("eupl", "eupl", f"eupl {_VERSION}1 [012]"),
    ("cecill", "cecill", f"cecill (?:[bc] )?{_LICENSE}|{_LICENSE} cecill"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION}3(?: 0)?"),
    ("osl-3.0", "software", f"open software {_LICENSE} (?:osl )?{_VERSION}3(?: 0)?"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("boost-1.0", "boost", f"boost software {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "illinois", f"university of illinois (?:ncsa )?open source {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE} {_VERSION}3|version 3 01? of the php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "clause", f"commons clause (?:{_LICENSE}|restriction)"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{_NC}|shield|strict|perimeter|small business)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "responsible", f"(?:open )?responsible ai {_LICENSE}"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d[ ’]utilisation commerciale"),
    ("cc-by-nd", "attribution", f"{_CC} pas de modifications?"),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by", "attribution", _CC),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by-nc", "atribución", "(?:creative commons )?atribución no ?comercial"),
    ("cc-by-nd", "atribución", "(?:creative commons )?atribución sin ?derivadas"),
    ("cc-by-sa", "atribución", "(?:creative commons )?atribución compartir ?igual"),
    (
        "cc-by",
        "commons",
        "creative commons (?:atribución|reconocimiento|attribuzione|atribuição)",
    ),
    (
        "cc0",
        "cc0",
        f"cc0 (?:1 0(?: universal)?(?: public domain)?|public domain|{_LICENSE})",
    ),
    ("cc0", "commons", "creative commons (?:zero|cc0|public domain dedication)"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "agreement", f"community data {_LICENSE} agreement"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE} {_VERSION}[123](?: 0)?"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|donated) (?:in|into|to) the public domain",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "no-mining",
        "mining",
        "rights for text and data mining|text and data mining (?:is|are) (?:prohibited|reserved)",
    ),
]

# Names and phrases that may mention a license without declaring it.
_MENTION_RULES = [
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|the) artistic {_LICENSE}"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("openrail", "openrail", "openrail"),
    ("cc0", "cc0", "cc0"),
    ("creative-commons", "commons", "creative commons"),
    ("public-domain", "domain", "(?<!not )in the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("some-reserved", "reserved", "some rights reserved"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", "защищены", "[Вв]се права защищены"),
]

# Phrases that are always reported, even inside a higher-priority match.
_BASE_PHRASE_RULES = [
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
]

LICENSE_RULES = (
    *(LicenseRule(*rule, priority=4, confidence=0.99) for rule in _IDENTIFIER_RULES),
    *(LicenseRule(*rule, priority=3, confidence=0.95) for rule in _LICENSE_TEXT_RULES),
    *(LicenseRule(*rule, priority=2, confidence=0.85) for rule in _NOTICE_RULES),
    *(
        LicenseRule(*rule, priority=1, confidence=0.6, base=True)
        for rule in _BASE_PHRASE_RULES
    ),
    *(LicenseRule(*rule, priority=1, confidence=0.5) for rule in _MENTION_RULES),
)
