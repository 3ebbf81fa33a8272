"""License detection rules, in descending order of priority.

A signature is a regular expression over normalized text, in which A to Z are lowercased and ASCII
punctuation is replaced by a single space: "Apache-2.0" becomes "apache 2 0". Matches start and end
at word boundaries. Uppercase words in a signature are its prefilter keywords, and every match must
contain at least one of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_KEYWORD = re.compile("[0-9]*[A-Z][A-Z0-9]*")


class Rule(NamedTuple):
    """A license detection rule. A rule without a label matches a known false positive."""

    label: str | None
    signature: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """Prefilter keywords. A text must contain at least one of them to match."""
        return sorted({word.lower() for word in _KEYWORD.findall(self.signature)})

    @property
    def pattern(self) -> str:
        """The regular expression to match: the signature with its keywords lowercased."""
        return _KEYWORD.sub(lambda match: match[0].lower(), self.signature)


_LICENSE = "licen[sc]e"
_LICENSE_KEYWORD = "(LICENSE|LICENCE)"
_VERSION_PREFIX = "(version |ver |v ?)?"
_SPDX_PREFIX = "SPDX license identifier"
_OSI_URL = "OPENSOURCE org licenses?"
_CC_URL = "CREATIVECOMMONS org licenses"
_CC = "creative COMMONS"
_CC_BY = f"{_CC} (attribution|by)"
_NC = "(non ?commercial|nc)"
_SA = "(share ?alike|sa)"
_NC_ES = "(atribución|reconocimiento) (NOCOMERCIAL|no COMERCIAL)"
_ND = "(no ?deriv(s|atives|ative works)|nd)"
_GPL_NAME = f"general public {_LICENSE}"
_BY_FSF = "( as published by the free software foundation)?( either)?"
_GRANTED = (
    "(licen[sc]ed|released|distributed|published|provided|(made )?available|offered)"
)
_UNDER = f"{_GRANTED} under (the terms (and conditions )?of )?(the |an? )?"
_COMMON_LICENSES = "(MIT|APACHE|BSD|GPL|LGPL|AGPL|MPL|ISC)"

_FALSE_POSITIVES = [
    (
        None,
        f"(not|never|no longer|isn t|aren t) {_UNDER}{_COMMON_LICENSES}( {_LICENSE})?( {_VERSION_PREFIX}[123]( 0)?)?",
    ),
    (
        None,
        f"(not|never|no longer) {_UNDER}GNU (lesser |affero )?{_GPL_NAME}( {_VERSION_PREFIX}[23])?",
    ),
    (
        None,
        f"(not|never|no longer) {_UNDER}(CC by( nc)?( sa| nd)?|{_CC}( {_LICENSE})?)",
    ),
    (
        None,
        f"(in)?compatible with the {_COMMON_LICENSES}( {_LICENSE})?( {_VERSION_PREFIX}[123]( 0)?)?",
    ),
    (None, "(not|never|no longer) (yet )?in the public DOMAIN"),
    (
        None,
        "(information|facts|details) (is |are |was |were )?already in the public DOMAIN",
    ),
    (None, "(gaz|carburant|essence ou|essence et|voitures? au|benzina e) GPL"),
    (
        None,
        "(indian|english|pakistan|bangladesh|malaysia) premier league (EPL|MPL)( [12] [01])?",
    ),
]

# SPDX license identifiers, as declared in source files.
_SPDX_IDENTIFIERS = [
    ("mit", f"{_SPDX_PREFIX} mit"),
    ("mit-0", f"{_SPDX_PREFIX} mit 0"),
    ("apache-2", f"{_SPDX_PREFIX} apache 2 0"),
    ("apache-2-llvm", f"{_SPDX_PREFIX} apache 2 0 with llvm exception"),
    ("apache-1.1", f"{_SPDX_PREFIX} apache 1 1"),
    ("0bsd", f"{_SPDX_PREFIX} 0bsd"),
    ("bsd-2-clause", f"{_SPDX_PREFIX} bsd 2 clause"),
    ("bsd-2-clause-patent", f"{_SPDX_PREFIX} bsd 2 clause patent"),
    ("bsd-3-clause", f"{_SPDX_PREFIX} bsd 3 clause"),
    ("bsd-4-clause", f"{_SPDX_PREFIX} bsd 4 clause"),
    ("isc", f"{_SPDX_PREFIX} isc"),
    ("gpl-1", f"{_SPDX_PREFIX} gpl 1 0( only| or later)?"),
    ("gpl-2", f"{_SPDX_PREFIX} gpl 2 0( only| or later)?"),
    (
        "gpl-2-classpath",
        f"{_SPDX_PREFIX} gpl 2 0( only| or later)? with classpath exception( 2 0)?",
    ),
    ("gpl-3", f"{_SPDX_PREFIX} gpl 3 0( only| or later)?"),
    ("lgpl-2", f"{_SPDX_PREFIX} lgpl 2 0( only| or later)?"),
    ("lgpl-2.1", f"{_SPDX_PREFIX} lgpl 2 1( only| or later)?"),
    ("lgpl-3", f"{_SPDX_PREFIX} lgpl 3 0( only| or later)?"),
    ("agpl-3", f"{_SPDX_PREFIX} agpl 3 0( only| or later)?"),
    ("gfdl", f"{_SPDX_PREFIX} gfdl 1 [123]"),
    ("mpl-1.1", f"{_SPDX_PREFIX} mpl 1 1"),
    ("mpl-2", f"{_SPDX_PREFIX} mpl 2 0"),
    ("epl-1", f"{_SPDX_PREFIX} epl 1 0"),
    ("epl-2", f"{_SPDX_PREFIX} epl 2 0"),
    ("eupl", f"{_SPDX_PREFIX} eupl 1 [012]"),
    ("cddl", f"{_SPDX_PREFIX} cddl 1 [01]"),
    ("artistic", f"{_SPDX_PREFIX} artistic [12] 0"),
    ("boost", f"{_SPDX_PREFIX} bsl 1 0"),
    ("busl", f"{_SPDX_PREFIX} busl 1 1"),
    ("zlib", f"{_SPDX_PREFIX} zlib"),
    ("unlicense", f"{_SPDX_PREFIX} unlicense"),
    ("ofl", f"{_SPDX_PREFIX} ofl 1 [01]"),
    ("python", f"{_SPDX_PREFIX} (python|psf) 2 0"),
    ("upl", f"{_SPDX_PREFIX} upl 1 0"),
    ("cc0", f"{_SPDX_PREFIX} cc0 1 0"),
    ("cc-by", f"{_SPDX_PREFIX} cc by [1-4] [05]"),
    ("cc-by-sa", f"{_SPDX_PREFIX} cc by sa [1-4] [05]"),
    ("proprietary", f"{_SPDX_PREFIX} (licenseref proprietary|unlicensed)"),
]

# Canonical license URLs.
_URLS = [
    ("mit", f"{_OSI_URL} mit( license)?"),
    ("mit", "MIT license org"),
    ("bsd-2-clause", f"{_OSI_URL} bsd (2 clause|license php)"),
    ("bsd-3-clause", f"{_OSI_URL} bsd 3 clause"),
    ("isc", f"{_OSI_URL} isc"),
    ("apache-2", "APACHE org licenses license 2 0"),
    ("apache-1.1", "APACHE org licenses license 1 1"),
    ("gpl-3", "GNU org licenses gpl 3 0"),
    ("gpl-2", "GNU org licenses (old licenses )?gpl 2 0"),
    ("gpl", "GNU org (licenses|copyleft) gpl"),
    ("lgpl-3", "GNU org licenses lgpl 3 0"),
    ("lgpl-2.1", "GNU org licenses (old licenses )?lgpl 2 1"),
    ("lgpl", "GNU org (licenses lgpl|copyleft lesser)"),
    ("agpl-3", "GNU org licenses agpl( 3 0)?"),
    ("gfdl", "GNU org (licenses|copyleft) fdl"),
    ("mpl-2", "MOZILLA org (en us )?mpl 2 0"),
    ("epl-1", "ECLIPSE org legal epl v10"),
    ("epl-2", "ECLIPSE org legal epl (2 0|v20)"),
    ("boost", "BOOST org license 1 0"),
    ("unlicense", "UNLICENSE org"),
    ("ofl", "(scripts SIL org ofl|OPENFONTLICENSE org)"),
    ("lppl", "latex project org LPPL"),
    ("php", "PHP net license 3 01?"),
    ("cc-by-nc-sa", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", f"{_CC_URL} by (nc nd|nd nc)"),
    ("cc-by-nc", f"{_CC_URL} by nc"),
    ("cc-by-sa", f"{_CC_URL} by sa"),
    ("cc-by-nd", f"{_CC_URL} by nd"),
    ("cc-by", f"{_CC_URL} by"),
    ("cc0", "CREATIVECOMMONS org publicdomain zero"),
    ("public-domain", "CREATIVECOMMONS org (publicdomain mark|licenses publicdomain)"),
    ("odbl", "OPENDATACOMMONS org licenses odbl"),
    ("odc-by", "OPENDATACOMMONS org licenses by"),
    ("pddl", "OPENDATACOMMONS org licenses pddl"),
    ("ogl", "NATIONALARCHIVES gov uk doc open government licence"),
]

# Excerpts unique to the text of one license or license family.
_LICENSE_EXCERPTS = [
    (
        "mit",
        "permission is HEREBY granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial PORTIONS",
    ),
    ("x11", "the name of the x CONSORTIUM shall not be used in advertising"),
    ("ncsa", "to deal with the software without RESTRICTION"),
    (
        "boost",
        "permission is HEREBY granted free of charge to any person or organization",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without fee is HEREBY granted",
    ),
    ("hpnd", "its documentation for any purpose and without fee is HEREBY granted"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is HEREBY granted",
    ),
    (
        "bsd",
        "REDISTRIBUTION and use in source and binary forms with or without modification",
    ),
    ("bsd", "REDISTRIBUTIONS of source code must retain the above copyright notice"),
    (
        "bsd-3-clause",
        "may be used to ENDORSE or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all advertising materials MENTIONING features or use of this software",
    ),
    ("apache-2", "terms and conditions for use REPRODUCTION and distribution"),
    ("apache-2", "on an as is basis without WARRANTIES or conditions of any kind"),
    (
        "apache-1.1",
        "this product includes software developed by the APACHE software foundation",
    ),
    ("zlib", "the origin of this software must not be MISREPRESENTED"),
    ("zlib", "altered source versions must be PLAINLY marked as such"),
    (
        "unlicense",
        "this is free and UNENCUMBERED software released into the public domain",
    ),
    (
        "gpl-3",
        f"the gnu {_GPL_NAME} is a free COPYLEFT license for software and other kinds",
    ),
    ("gpl-2", f"GNU {_GPL_NAME} version 2 june 1991"),
    ("gpl-3", f"GNU {_GPL_NAME} version 3 29 june 2007"),
    ("lgpl-2.1", f"GNU lesser {_GPL_NAME} version 2 1 february 1999"),
    (
        "agpl-3",
        "to ensure COOPERATION with the community in the case of network server software",
    ),
    ("gfdl", "with no INVARIANT sections no front cover texts and no back cover texts"),
    (
        "fsfap",
        "are permitted in any medium without ROYALTY provided the copyright notice",
    ),
    ("gpl-2-classpath", "this particular file as subject to the CLASSPATH exception"),
    ("mpl-2", "if a copy of the MPL was not distributed with this file"),
    ("epl", f"program is provided under the terms of this ECLIPSE public {_LICENSE}"),
    ("cddl", "when distributing covered code include this CDDL header in each file"),
    ("artistic", "(modify it|distributed) under the same terms as PERL( 5)?( itself)?"),
    ("ruby", "(modify it|distributed) under the same terms as RUBY( itself)?"),
    ("python", "this license agreement is between the PYTHON software foundation"),
    ("openssl", "developed by the OPENSSL project for use in the openssl toolkit"),
    ("ofl", "to any person obtaining a copy of the FONT software"),
    ("beerware", "you think this stuff is worth it you can buy me a BEER in return"),
    ("json", "the software shall be used for good not EVIL"),
    ("public-domain", "the author DISCLAIMS copyright to this source code"),
    ("cc0", "(has|have) WAIVED all copyright and related or neighbou?ring rights"),
    ("cc0", "DEDICATED all copyright and related and neighbou?ring rights"),
    (
        "cc-by",
        "permits UNRESTRICTED use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        f"permits (unrestricted )?{_NC} (re ?)?use distribution and REPRODUCTION",
    ),
    ("unicode", "to any person obtaining a copy of the UNICODE data files"),
    (
        "commons-clause",
        f"the {_LICENSE_KEYWORD} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2",
        "you may not provide the software to third parties as a HOSTED or managed",
    ),
]

# Three literal phrases that reports count separately.
BASE_RULES = (
    Rule("mit", "under the MIT license", 0.9),
    Rule("apache-2", "APACHE license version 2", 0.9),
    Rule("cc-by-nc", "CC by nc", 0.9),
)

# Notices that apply a license, declare a work public domain, or reserve rights.
_NOTICES = [
    ("mit", f"{_UNDER}(MIT|EXPAT)( x11| expat)?( {_LICENSE})?"),
    ("mit", f"governed by (an?|the) MIT (style )?{_LICENSE}"),
    ("mit", "unter der mit LIZENZ"),
    ("mit", "(sous (la )?licence|bajo (la )?licencia) MIT"),
    (
        "apache-2",
        f"{_UNDER}APACHE (software )?({_LICENSE} )?{_VERSION_PREFIX}2( 0)?( {_LICENSE})?",
    ),
    ("apache-2", f"unter der APACHE lizenz {_VERSION_PREFIX}2( 0)?"),
    (
        "apache-2",
        "(sous (la )?licence|bajo (la )?licencia) APACHE (version |versión )?2( 0)?",
    ),
    ("bsd", f"governed by (a|the) BSD (style )?{_LICENSE}"),
    ("bsd", f"{_UNDER}BSD (style |like )?{_LICENSE}"),
    ("isc", f"{_UNDER}ISC( {_LICENSE})?"),
    ("gpl-3", f"GNU {_GPL_NAME}( gpl)?{_BY_FSF} {_VERSION_PREFIX}3( 0)?"),
    ("gpl-2", f"GNU {_GPL_NAME}( gpl)?{_BY_FSF} {_VERSION_PREFIX}2( 0)?"),
    ("gpl-1", f"GNU {_GPL_NAME}{_BY_FSF} version 1"),
    ("gpl-3", f"version 3 of the GNU {_GPL_NAME}"),
    ("gpl-2", f"version 2 of the GNU {_GPL_NAME}"),
    ("lgpl-3", f"GNU lesser {_GPL_NAME}( lgpl)?{_BY_FSF} {_VERSION_PREFIX}3( 0)?"),
    ("lgpl-2.1", f"GNU lesser {_GPL_NAME}( lgpl)?{_BY_FSF} {_VERSION_PREFIX}2 1"),
    ("lgpl-2", f"GNU (library|lesser) {_GPL_NAME}{_BY_FSF} {_VERSION_PREFIX}2( 0)?"),
    ("agpl-3", f"(gnu )?AFFERO {_GPL_NAME}( agpl)?{_BY_FSF} {_VERSION_PREFIX}3( 0)?"),
    ("mpl-2", f"MOZILLA public {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("mpl-1.1", f"MOZILLA public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("epl-2", f"ECLIPSE public {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("epl-1", f"ECLIPSE public {_LICENSE} {_VERSION_PREFIX}1( 0)?"),
    ("eupl", f"{_UNDER}EUPL"),
    ("boost", f"{_UNDER}BOOST software {_LICENSE}"),
    ("zlib", f"{_UNDER}ZLIB( libpng)? {_LICENSE}"),
    ("cc-by-nc-sa", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nc-nd", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by-nc", f"{_CC_BY} {_NC}"),
    ("cc-by-sa", f"{_CC_BY} {_SA}"),
    ("cc-by-nd", f"{_CC_BY} {_ND}"),
    ("cc-by", f"{_CC} attribution"),
    ("cc-by-nc-sa", "CC by nc sa"),
    ("cc-by-nc-nd", "CC by nc nd"),
    ("cc-by-sa", "CC by sa"),
    ("cc-by-nd", "CC by nd"),
    ("cc-by", f"CC by ([1-4] [05]|{_LICENSE})"),
    (
        "cc0",
        f"({_CC} (zero|cc0|public domain dedication)|CC0 (1 0|public domain|{_LICENSE}))",
    ),
    (
        "cc-by-nc-sa",
        "NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc-nd", "NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(en)?"),
    ("cc-by-nc", "NAMENSNENNUNG (nicht ?kommerziell|keine kommerzielle nutzung)"),
    ("cc-by-sa", "NAMENSNENNUNG weitergabe unter gleichen bedingungen"),
    ("cc-by-nd", "NAMENSNENNUNG keine ?bearbeitung(en)?"),
    ("cc-by", "NAMENSNENNUNG [1-4] [05]"),
    (
        "cc-by-nc-sa",
        "attribution pas d[ ’]utilisation COMMERCIALE partage dans les mêmes",
    ),
    (
        "cc-by-nc-nd",
        "attribution pas d[ ’]utilisation COMMERCIALE pas de modifications?",
    ),
    ("cc-by-nc", "(attribution|paternité) pas d[ ’]utilisation COMMERCIALE"),
    (
        "cc-by-sa",
        "(attribution|paternité) PARTAGE (dans les mêmes conditions|à l[ ’]identique)",
    ),
    ("cc-by-nd", "(attribution|paternité) pas de (MODIFICATION|MODIFICATIONS)"),
    ("cc-by-nc-sa", f"{_NC_ES} compartir ?igual"),
    ("cc-by-nc-nd", f"{_NC_ES} sin ?(obra ?)?derivadas?"),
    ("cc-by-nc", _NC_ES),
    ("cc-by-sa", "(atribución|reconocimiento) (COMPARTIRIGUAL|COMPARTIR igual)"),
    ("public-domain", "(released|placed|dedicated|put) (in|into|to) the public DOMAIN"),
    (
        "public-domain",
        "this (work|file|code|software|image|text|book) is in the public DOMAIN",
    ),
    ("public-domain", "dieses (werk|bild|dokument) ist GEMEINFREI"),
    ("public-domain", "(est|placée?|tombée?) dans le DOMAINE public"),
    ("public-domain", "(es de|está en el|pertenece al) DOMINIO público"),
    ("all-rights-reserved", "all rights (are )?RESERVED"),
    ("all-rights-reserved", "alle rechte (sind |bleiben )?VORBEHALTEN"),
    ("all-rights-reserved", "tous (les )?DROITS (sont )?r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "(todos los DERECHOS reservados|reservados todos los DERECHOS)",
    ),
    ("all-rights-reserved", "tutti i DIRITTI (sono )?riservati"),
    ("all-rights-reserved", "todos os DIREITOS reservados"),
    ("all-rights-reserved", "alle rechten VOORBEHOUDEN"),
    ("proprietary", "(PROPRIETARY and confidential|confidential and PROPRIETARY)"),
    (
        "proprietary",
        "(UNAUTHORIZED|UNAUTHORISED) (copying|reproduction|distribution) of this",
    ),
    (
        "proprietary",
        "no part of this (book|publication|work|document|site) may be REPRODUCED",
    ),
    ("proprietary", "may not be published broadcast rewritten or REDISTRIBUTED"),
    ("proprietary", "NACHDRUCK (auch auszugsweise )?(verboten|nur mit genehmigung)"),
    ("proprietary", "reproduction (même partielle )?(est )?(strictement )?INTERDITE"),
    ("proprietary", "PROHIBIDA (su|la) reproducción"),
    (
        "non-commercial",
        "for (personal (and )?)?(NONCOMMERCIAL|non COMMERCIAL) (use|purposes) only",
    ),
    (
        "non-commercial",
        "for (academic|research|educational) (and research )?PURPOSES only",
    ),
    ("no-text-mining", "including (those |rights )?for text and data MINING"),
    (
        "no-text-mining",
        "may not be used (to TRAIN|for TRAINING) (any )?(ai|machine learning)",
    ),
]

# License names with no statement of what they apply to.
_LICENSE_NAMES = [
    ("mit", f"(MIT|EXPAT) {_LICENSE}"),
    ("mit-0", "MIT no attribution"),
    ("x11", f"X11 {_LICENSE}"),
    (
        "apache-2",
        f"APACHE (software )?({_LICENSE} {_VERSION_PREFIX}2( 0)?|{_VERSION_PREFIX}2( 0)? {_LICENSE})",
    ),
    ("apache-1.1", f"APACHE (software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache", f"APACHE (software )?{_LICENSE}"),
    ("0bsd", f"(BSD zero clause|zero clause BSD)( {_LICENSE})?"),
    (
        "bsd-2-clause",
        f"(BSD (2|two) clause|(2|two) clause BSD|simplified BSD)( {_LICENSE})?",
    ),
    ("bsd-3-clause", f"(BSD (3|three) clause|(3|three) clause BSD)( {_LICENSE})?"),
    ("bsd-3-clause", f"(new|modified|revised) BSD {_LICENSE}"),
    (
        "bsd-4-clause",
        f"(BSD (4|four) clause|(4|four) clause BSD|original BSD) {_LICENSE}",
    ),
    ("bsd", f"BSD (style |like )?{_LICENSE}"),
    ("isc", f"ISC {_LICENSE}"),
    ("gpl", f"GNU ({_GPL_NAME}|public {_LICENSE})"),
    ("gpl", "(licence publique générale|licencia pública general( de)?) GNU"),
    ("lgpl", f"(gnu )?(LESSER|LIBRARY) {_GPL_NAME}"),
    ("agpl", f"(gnu )?AFFERO ({_GPL_NAME}|gpl)"),
    ("gfdl", f"GNU (free documentation {_LICENSE}|fdl|lizenz für freie dokumentation)"),
    ("mpl", f"MOZILLA public {_LICENSE}"),
    ("epl", f"ECLIPSE public {_LICENSE}"),
    ("bsd-3-clause", f"ECLIPSE distribution {_LICENSE}"),
    ("cpl", f"common public {_LICENSE_KEYWORD}"),
    ("cpal", f"common public ATTRIBUTION {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE_KEYWORD}"),
    ("eupl", f"european union public {_LICENSE_KEYWORD}"),
    ("cecill", f"(CECILL( [bc])? {_LICENSE}|licence CECILL)"),
    (
        "artistic",
        f"(perl ARTISTIC {_LICENSE}|ARTISTIC {_LICENSE} {_VERSION_PREFIX}[12] 0)",
    ),
    ("afl", f"academic free {_LICENSE_KEYWORD}"),
    ("osl", f"open software {_LICENSE_KEYWORD}"),
    ("ecl", f"educational community {_LICENSE_KEYWORD}"),
    ("upl", f"universal PERMISSIVE {_LICENSE}"),
    ("ms-pl", f"MICROSOFT (public|permissive) {_LICENSE}"),
    ("ms-rl", f"MICROSOFT reciprocal {_LICENSE}"),
    ("apsl", f"APPLE public source {_LICENSE}"),
    ("boost", f"BOOST software {_LICENSE}"),
    ("zlib", f"ZLIB( libpng)? {_LICENSE}"),
    ("ncsa", f"NCSA open source {_LICENSE}"),
    ("python", f"(PYTHON software foundation|PSF) {_LICENSE}"),
    ("php", f"PHP {_LICENSE}"),
    ("postgresql", f"POSTGRESQL {_LICENSE}"),
    ("openssl", f"(OPENSSL|SSLEAY) {_LICENSE}"),
    ("zpl", f"ZOPE public {_LICENSE}"),
    ("w3c", f"W3C (software|document|software and document) (notice and )?{_LICENSE}"),
    ("lppl", f"LATEX project public {_LICENSE}"),
    ("ofl", f"(sil )?open FONT {_LICENSE}"),
    ("blue-oak", f"blue OAK model {_LICENSE}"),
    ("mulan", f"MULAN (psl|permissive software {_LICENSE})"),
    ("beerware", f"(BEERWARE|BEER ware) {_LICENSE}"),
    ("unlicense", "the UNLICENSE"),
    ("sspl", f"server side public {_LICENSE_KEYWORD}"),
    ("busl", f"business source {_LICENSE_KEYWORD}"),
    ("elastic-2", f"ELASTIC {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("commons-clause", f"COMMONS clause {_LICENSE} condition"),
    (
        "polyform",
        "POLYFORM (noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("hippocratic", f"HIPPOCRATIC {_LICENSE}"),
    ("openrail", f"(OPENRAIL|open RAIL)( [md])? {_LICENSE}"),
    ("odbl", f"open DATABASE {_LICENSE}"),
    ("odc-by", f"open data COMMONS attribution {_LICENSE}"),
    ("pddl", f"public domain DEDICATION and {_LICENSE}"),
    ("cdla", f"community data {_LICENSE_KEYWORD} agreement"),
    ("ogl", f"open government {_LICENSE_KEYWORD}"),
    ("etalab", "licence OUVERTE( open licence| etalab| [12] 0)"),
    ("dl-de", "DATENLIZENZ deutschland( namensnennung( version)? [12] 0)?"),
    ("free-art", f"(free art {_LICENSE_KEYWORD}|LICENCE art libre|LIZENZ freie kunst)"),
    ("creative-commons", f"{_CC} ({_LICENSE}|lizenz)"),
    ("proprietary", f"end user {_LICENSE_KEYWORD} agreement"),
]

# Abbreviations and metadata fields, which can be ambiguous.
_MENTIONS = [
    ("mit", f"{_LICENSE} MIT"),
    ("mit", "MIT licen[sc]ed"),
    ("apache-2", f"({_LICENSE} APACHE 2( 0)?|APACHE 2( 0)? licen[sc]ed|ASL 2 0|ALV2)"),
    ("bsd", "BSD licen[sc]ed"),
    ("isc", f"{_LICENSE} ISC"),
    ("gpl-3", f"(GPLV3|GPL3|GPL {_VERSION_PREFIX}3( 0)?)"),
    ("gpl-2", f"(GPLV2|GPL2|GPL {_VERSION_PREFIX}2( 0)?)"),
    ("gpl", "GPL"),
    ("lgpl-3", f"(LGPLV3|LGPL3|LGPL {_VERSION_PREFIX}3( 0)?)"),
    ("lgpl-2.1", f"(LGPLV2|LGPL2|LGPL {_VERSION_PREFIX}2) 1"),
    ("lgpl", "LGPL"),
    ("agpl-3", f"(AGPLV3|AGPL3|AGPL {_VERSION_PREFIX}3( 0)?)"),
    ("agpl", "AGPL"),
    ("gfdl", "GFDL"),
    ("mpl-2", f"(MPLV2|MPL2|MPL {_VERSION_PREFIX}2 0)"),
    ("mpl-1.1", f"MPL {_VERSION_PREFIX}1 1"),
    ("epl-2", f"EPL {_VERSION_PREFIX}2 0"),
    ("epl-1", f"EPL {_VERSION_PREFIX}1 0"),
    ("eupl", "EUPL"),
    ("cddl", "CDDL"),
    ("sspl", "SSPL"),
    ("wtfpl", "WTFPL"),
    ("0bsd", "0BSD"),
    ("cc0", "CC0"),
    ("odbl", "ODBL"),
    ("odc-by", "ODC by"),
    ("creative-commons", "some rights RESERVED"),
]


def _build_rules(
    confidence: float, signatures: list[tuple[str | None, str]]
) -> Iterator[Rule]:
    return (Rule(label, signature, confidence) for label, signature in signatures)


RULES = (
    *_build_rules(0.0, _FALSE_POSITIVES),
    *_build_rules(1.0, _SPDX_IDENTIFIERS),
    *_build_rules(0.95, _URLS),
    *_build_rules(0.95, _LICENSE_EXCERPTS),
    *BASE_RULES,
    *_build_rules(0.9, _NOTICES),
    *_build_rules(0.7, _LICENSE_NAMES),
    *_build_rules(0.5, _MENTIONS),
)
