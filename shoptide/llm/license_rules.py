"""License detection rules, in priority order.

Patterns match whole words in normalized text: A-Z is lowercased, and each run of non-alphanumeric ASCII characters
is replaced with one space, so ``GPL-2.0`` becomes ``gpl 2 0``. Each table row has a label, a keyword and a pattern.
The keyword must appear as a word in every match, because a rule runs only on texts that contain it. In the patterns,
``...`` skips up to twelve words, and ``license`` also matches ``licence``.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    kind: str = "name"
    confidence: float = 0.7


FAMILY = "family"

# Unversioned names of the most common license families. They match literally, and the first word is the keyword.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Identifiers that are recognised after "SPDX-License-Identifier:".
_SPDX_IDENTIFIERS = """
0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 blueoak-1.0.0 bsd-2-clause bsd-3-clause bsd-4-clause
bsl-1.0 busl-1.1 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 ecl-2.0 elastic-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2
gfdl-1.2 gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 lppl-1.3c mit mit-0 mpl-1.1 mpl-2.0 ms-pl
ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 postgresql psf-2.0 sspl-1.0 unlicense upl-1.0 wtfpl zlib
"""

# Sentences from the body of a license.
_LICENSE_TEXT_PATTERNS = """
0bsd          fee           distribute this software for any purpose with or without fee is hereby granted the software
agpl-3.0      network       remote network interaction use with the gnu general public license
agpl-3.0      affero        gnu affero general public license version 3 19 november 2007
apache-1.1    apache        the names? apache ... must not be used to endorse or promote products
apache-2.0    apache        apache license version 2 0 january 2004
apache-2.0    reproduction  terms and conditions for use reproduction and distribution
artistic-1.0  semblance     copyright holder maintains some semblance of artistic control
artistic-2.0  establishes   this license establishes the terms under which a given free software package may be copied
beerware      beer          you think this stuff is worth it you can buy me a beer in return
blueoak-1.0.0 contributors  as much permission to work with this software as possible while protecting contributors
bsd           binary        redistribution and use in source and binary forms with or without modification
bsd-2-clause  materials     and or other materials provided with the distribution this software is provided
bsd-3-clause  endorse       neither the names? of ... may be used to endorse or promote products derived from
bsd-4-clause  advertising   all advertising materials mentioning features or use of this software must display
bsl-1.0       organization  any person or organization obtaining a copy of the software and accompanying documentation
busl-1.1      business      the business source license ... is not an open source license
cc0-1.0       affirmer      affirmer hereby overtly fully permanently irrevocably and unconditionally waives
elastic-2.0   hosted        you may not provide the software to third parties as a hosted or managed service
epl           eclipse       the accompanying program is provided under the terms of this eclipse public license
gfdl          textbook      the purpose of this license is to make a manual textbook or other
gpl-1.0       gnu           gnu general public license version 1 february 1989
gpl-2.0       gnu           gnu general public license version 2 june 1991
gpl-3.0       gnu           gnu general public license version 3 29 june 2007
gpl-3.0       copyleft      the gnu general public license is a free copyleft license for software and other kinds
hpnd          supporting    both that (?:the )?copyright notice and this permission notice appear in supporting
isc           fee           for any purpose with or without fee is hereby granted provided that the above copyright
json          evil          the software shall be used for good not evil
lgpl-2.0      gnu           gnu library general public license version 2 june 1991
lgpl-2.1      lesser        gnu lesser general public license version 2 1 february 1999
lgpl-3.0      lesser        gnu lesser general public license version 3 29 june 2007
mit           hereby        permission is hereby granted free of charge to any person obtaining a copy
mit           portions      this permission notice shall be included in all copies or substantial portions of
mpl-2.0       incompatible  this source code form is incompatible with secondary licenses
ms-pl         governs       this license governs use of the accompanying software if you use the software you accept
ncsa          restriction   to deal with the software without restriction including without limitation
ofl-1.1       font          neither the font software nor any of its individual components ... may be sold by itself
openssl       openssl       software developed by the openssl project for use in the openssl toolkit
postgresql    hereby        without fee and without a written agreement is hereby granted
psf-2.0       psf           psf hereby grants licensee a nonexclusive royalty free world wide license
sqlite        blessing      in place of a legal notice here is a blessing
sspl-1.0      functionality make the functionality of the program or a modified version available to third parties as a
unlicense     unencumbered  this is free and unencumbered software released into the public domain
wtfpl         fuck          you just do what the fuck you want to
x11           consortium    the name of the x consortium shall not be used in advertising
zlib          origin        the origin of this software must not be misrepresented
zlib          plainly       altered source versions must be plainly marked as such
"""

# Notices that state a work's licensing terms.
_NOTICE_PATTERNS = """
agpl-3.0      affero        under the terms of the (?:gnu )?affero general public license ... version 3(?: 0)?
apache-2.0    apache        licensed under the apache license version 2(?: 0)?
apache-2.0    asf           licensed to the apache software foundation asf under one or more contributor license
apache-2.0    asf           the asf licenses this file to you under the apache license(?: version 2 0)?
bsd           bsd           use of this source code is governed by a bsd style license
cc0-1.0       waived        has waived all copyright and related or neighbou?ring rights
cddl          contents      the contents of this file are subject to ... common development and distribution license
epl-1.0       eclipse       made available under the terms of the eclipse public license (?:v ?|version )?1 0
epl-2.0       eclipse       made available under the terms of the eclipse public license (?:v ?|version )?2 0
eupl-1.1      eupl          licensed under the eupl (?:v ?|version )?1 1
eupl-1.2      eupl          licensed under the eupl (?:v ?|version )?1 2
gfdl-1.2      gnu           under the terms of the gnu free documentation license version 1 2
gfdl-1.3      gnu           under the terms of the gnu free documentation license version 1 3
gpl-1.0       gnu           gnu general public license as published by ... version 1
gpl-2.0       gnu           gnu general public license as published by ... version 2
gpl-3.0       gnu           gnu general public license as published by ... version 3
gpl-classpath classpath     subject to the classpath exception
gpl-gcc       gcc           permissions described in the gcc runtime library exception
lgpl-2.0      gnu           gnu library general public license as published by ... version 2
lgpl-2.1      lesser        gnu lesser general public license as published by ... version 2 1
lgpl-3.0      lesser        gnu lesser general public license as published by ... version 3
lppl          latex         under the conditions of the latex project public license
mit           mit           (?:licensed|released|distributed|available) under (?:the terms of )?the mit license
mit           mit           use of this source code is governed by an? mit style license
mpl-1.1       mozilla       the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0       mozilla       this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0       mpl           if a copy of the mpl was not distributed with this file
ofl-1.1       font          this font software is licensed under the sil open font license(?: version 1 1)?
ogl-uk        sector        contains public sector information licensed under the open government license
perl          perl          under the same terms as (?:the )?perl(?: 5 programming language system)? itself
proprietary   confidential  (?:proprietary and confidential|confidential and proprietary)
proprietary   copying       unauthori[sz]ed copying of this (?:file|software|work) ... is (?:strictly )?prohibited
proprietary   reproduced    no part of this (?:publication|book|work|document|website) may be reproduced
proprietary   rewritten     may not be published broadcast rewritten or redistributed
proprietary   reproduced    may not be reproduced ... without (?:the |prior |express ){0,3}written permission
public-domain domain        (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain domain        this (?:work|file|code|text|image|software) is in the public domain
public-domain government    work of the (?:united states|u s) (?:federal )?government ... not subject to copyright
gutenberg     gutenberg     under the terms of the project gutenberg license
ruby          ruby          under the same (?:terms|license) (?:as|of) ruby
"""

# URLs where licenses are published.
_URL_PATTERNS = """
agpl-3.0      agpl            gnu org licenses agpl(?: 3 0)?
apache-1.1    apache          apache org licenses license 1 1
apache-2.0    apache          apache org licenses license 2 0
apache-2.0    opensource      opensource org licenses? apache 2 0
artistic-2.0  perlfoundation  perlfoundation org artistic license 2 ?0
blueoak-1.0.0 blueoakcouncil  blueoakcouncil org license 1 0 0
bsd-2-clause  opensource      opensource org licenses? bsd 2 clause
bsd-3-clause  opensource      opensource org licenses? bsd 3 clause
bsl-1.0       boost           boost org license 1 0
cc0-1.0       creativecommons creativecommons org publicdomain zero 1 0
cecill        cecill          cecill info licenses
epl-1.0       eclipse         eclipse org legal epl v10
epl-2.0       eclipse         eclipse org legal epl (?:v20|2 0)
gfdl          fdl             gnu org (?:licenses|copyleft) fdl
gpl           gpl             gnu org (?:licenses|copyleft) gpl
gpl-2.0       gpl             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0       gpl             gnu org licenses gpl 3 0
isc           opensource      opensource org licenses? isc
lgpl          lgpl            gnu org licenses lgpl
lgpl-2.1      lgpl            gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0      lgpl            gnu org licenses lgpl 3 0
lppl          lppl            latex project org lppl
mit           opensource      opensource org licenses? mit(?: license)?
mpl-1.1       mozilla         mozilla org mpl (?:mpl )?1 1
mpl-2.0       mozilla         mozilla org (?:en us )?mpl 2 0
odbl-1.0      opendatacommons opendatacommons org licenses odbl
odc-by-1.0    opendatacommons opendatacommons org licenses by
ofl-1.1       ofl             scripts sil org ofl
ogl-uk        nationalarchives nationalarchives gov uk doc open government license
pddl-1.0      opendatacommons opendatacommons org licenses pddl
php-3.01      php             php net license 3 01
public-domain creativecommons creativecommons org publicdomain mark 1 0
unicode       unicode         unicode org (?:copyright|license)
unlicense     unlicense       unlicense org
w3c           w3              w3 org consortium legal (?:[0-9]{4} )?copyright software
wtfpl         wtfpl           wtfpl net
zlib          zlib            zlib net zlib license
"""

# Names and abbreviations, most with a version.
_NAME_PATTERNS = """
0bsd          bsd           (?:zero clause bsd|bsd zero clause)(?: license)?
afl           academic      academic free license
afl-2.1       academic      academic free license (?:afl )?(?:v ?|version )?2 1
afl-3.0       academic      academic free license (?:afl )?(?:v ?|version )?3 0
agpl          affero        (?:gnu )?affero (?:general public license|gpl)
agpl-3.0      affero        (?:gnu )?affero (?:general public license|gpl) (?:v ?|version )3(?: 0)?
agpl-3.0      agpl          (?:gnu )?agpl (?:v ?|version )?3(?: 0)?
agpl-3.0      agplv3        (?:gnu )?agplv3
apache        apache        apache software license
apache-1.0    apache        apache (?:software )?license (?:v ?|version )?1 0
apache-1.1    apache        apache (?:software )?license (?:v ?|version )?1 1
apache-2.0    apache        apache (?:software )?license (?:(?:v ?|version )2(?: 0)?|2 0)
apache-2.0    apache        apache v?2(?: 0)? licensed?
apsl          apple         apple public source license
artistic      artistic      (?:perl|clarified) artistic license
artistic-1.0  artistic      artistic license (?:v ?|version )?1 0
artistic-2.0  artistic      artistic license (?:v ?|version )?2 0
beerware      beer          beer ware license
blueoak-1.0.0 oak           blue oak model license
bsd           bsd           bsd (?:style )?licensed?
bsd-2-clause  bsd           (?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: license)?
bsd-2-clause  bsd           simplified bsd license
bsd-2-clause  freebsd       freebsd license
bsd-3-clause  bsd           (?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: license)?
bsd-3-clause  bsd           (?:new|modified|revised) bsd license
bsd-4-clause  bsd           (?:(?:4|four) clause bsd|bsd (?:4|four) clause)(?: license)?
bsd-4-clause  bsd           original bsd license
bsl-1.0       boost         boost software license(?: (?:v ?|version )?1 0)?
busl-1.1      business      business source license(?: 1 1)?
cal-1.0       autonomy      cryptographic autonomy license
cc0-1.0       cc0           (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0-1.0       commons       creative commons (?:zero|public domain dedication)
cddl          distribution  common development and distribution license
cddl-1.0      cddl          cddl (?:v ?|version )?1 0
cddl-1.1      cddl          cddl (?:v ?|version )?1 1
cdla-permissive permissive  (?:community data license agreement|cdla) permissive
cdla-sharing  sharing       (?:community data license agreement|cdla) sharing
cecill        cecill        cecill (?:[bc] )?(?:free software )?license
cern-ohl      cern          cern (?:open hardware license|ohl)
commons-clause commons      commons clause license condition
cpal-1.0      attribution   common public attribution license
cpl-1.0       common        common public license
cpol          project       code project open license
ecl-2.0       educational   educational community license (?:v ?|version )?2 0
edl-1.0       eclipse       eclipse distribution license
efl           eiffel        eiffel forum license
elastic-2.0   elastic       elastic license (?:v ?|version )?2(?: 0)?
epl           eclipse       eclipse public license
epl-1.0       eclipse       eclipse public license (?:v ?|version )?1 0
epl-2.0       eclipse       eclipse public license (?:v ?|version )?2 0
erlpl-1.1     erlang        erlang public license
etalab        ouverte       license ouverte
eupl          european      european union public license
eupl-1.1      european      european union public license (?:eupl )?(?:v ?|version )?1 1
eupl-1.2      european      european union public license (?:eupl )?(?:v ?|version )?1 2
fal           art           (?:free art license|license art libre)
fsl           functional    functional source license
ftl           freetype      freetype (?:project )?license
gfdl          gnu           gnu (?:free documentation license|fdl)
gfdl-1.1      gnu           gnu (?:free documentation license|fdl) (?:v ?|version )?1 1
gfdl-1.2      gnu           gnu (?:free documentation license|fdl) (?:v ?|version )?1 2
gfdl-1.3      gnu           gnu (?:free documentation license|fdl) (?:v ?|version )?1 3
gpl           gpl           (?:gnu gpl|gpl licensed?)
gpl-1.0       gnu           gnu general public license (?:gpl )?(?:v ?|version )1(?: 0)?
gpl-2.0       gnu           gnu general public license (?:gpl )?(?:v ?|version )2(?: 0)?
gpl-2.0       gnu           version 2 of the gnu general public license
gpl-2.0       gpl           (?:gnu )?gpl (?:v ?|version )?2(?: 0)?
gpl-2.0       gplv2         (?:gnu )?gplv2
gpl-3.0       gnu           gnu general public license (?:gpl )?(?:v ?|version )3(?: 0)?
gpl-3.0       gnu           version 3 of the gnu general public license
gpl-3.0       gpl           (?:gnu )?gpl (?:v ?|version )?3(?: 0)?
gpl-3.0       gplv3         (?:gnu )?gplv3
hippocratic   hippocratic   hippocratic license
icu           icu           icu license
ijg           jpeg          independent jpeg group license
imagemagick   imagemagick   imagemagick license
ipl-1.0       ibm           ibm public license
isc           isc           isc licensed?
lgpl          lesser        (?:gnu )?lesser (?:general public license|gpl)
lgpl          lgpl          (?:gnu lgpl|lgpl licensed?)
lgpl-2.0      gnu           gnu library general public license(?: (?:v ?|version )2(?: 0)?)?
lgpl-2.1      lesser        (?:gnu )?lesser (?:general public license|gpl) (?:lgpl )?(?:v ?|version )?2 1
lgpl-2.1      lgpl          (?:gnu )?lgpl (?:v ?|version )?2 1
lgpl-2.1      lgplv2        (?:gnu )?lgplv2 1
lgpl-3.0      lesser        (?:gnu )?lesser (?:general public license|gpl) (?:lgpl )?(?:v ?|version )3(?: 0)?
lgpl-3.0      lgpl          (?:gnu )?lgpl (?:v ?|version )?3(?: 0)?
lgpl-3.0      lgplv3        (?:gnu )?lgplv3
libpng        libpng        libpng license
llama         llama         llama (?:[0-9] ){0,2}community license
lpl           lucent        lucent public license
lppl          latex         latex project public license
miros         miros         miros license
mit           expat         expat license
mit           mit           mit licensed
mit-0         mit           mit (?:0 license|no attribution)
mpl           mozilla       mozilla public license
mpl-1.0       mozilla       mozilla public license (?:mpl )?(?:v ?|version )?1 0
mpl-1.1       mozilla       mozilla public license (?:mpl )?(?:v ?|version )?1 1
mpl-2.0       mozilla       mozilla public license (?:mpl )?(?:v ?|version )?2 0
mpl-2.0       mpl           mpl (?:v ?|version )?2 0
ms-pl         microsoft     microsoft public license
ms-rl         microsoft     microsoft reciprocal license
mulanpsl-2.0  mulan         mulan (?:permissive software license|psl) (?:v ?|version )2
nasa-1.3      nasa          nasa open source agreement
ncsa          ncsa          (?:university of illinois )?ncsa open source license
npl           netscape      netscape public license
odbl-1.0      database      (?:open data commons )?open database license
odbl-1.0      odbl          odbl(?: v?1 0)?
odc-by-1.0    commons       open data commons attribution license
ofl           font          (?:sil )?open font license
ofl-1.1       font          (?:sil )?open font license (?:v ?|version )?1 1
ogl-uk        government    open government license (?:v ?|version )[123] 0
ogl-canada    canada        open government license canada
open-game     game          open game license
openldap      openldap      openldap public license
openrail      openrail      (?:creativeml |bigscience |bigcode )?openrail(?: m)?
openssl       openssl       openssl license
opl           publication   open publication license
osl           software      open software license
osl-3.0       software      open software license (?:osl )?(?:v ?|version )?3 0
pddl-1.0      dedication    (?:open data commons )?public domain dedication (?:and )?license
php-3.01      php           php license (?:v ?|version )?3 01
polyform      polyform      polyform (?:noncommercial|shield|perimeter|strict|small business|free trial) license
postgresql    postgresql    postgresql license
psf-2.0       python        python software foundation license(?: version 2)?
qpl-1.0       q             q public license
rpl           reciprocal    reciprocal public license
rsal          redis         redis source available license
ruby          ruby          ruby license
sleepycat     sleepycat     sleepycat (?:public )?license
spl-1.0       sun           sun public license
sspl-1.0      server        server side public license
ubuntu-font   ubuntu        ubuntu font license
unicode       unicode       unicode (?:inc )?license(?: agreement| v3)?
unlicense     unlicense     the unlicense
upl-1.0       permissive    universal permissive license
vim           vim           vim license
w3c           w3c           w3c (?:software (?:and document )?(?:notice and )?|document )license
wtfpl         fuck          do what the fuck you want to public license
wtfpl         wtfpl         wtfpl
wxwindows     wxwindows     wxwindows library license
x11           x11           x11 license
zlib          zlib          zlib (?:libpng )?license
zpl           zope          zope public license
"""

# Rights statements that do not name a specific license.
_HINT_PATTERNS = """
all-rights-reserved reserved    all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved droits      tous droits r[eéÉ]serv[eéÉ]s
all-rights-reserved reservados  todos (?:los derechos|os direitos) reservados
all-rights-reserved riservati   tutti i diritti (?:sono )?riservati
all-rights-reserved rechten     alle rechten voorbehouden
creative-commons    commons     creative commons licensed?
creative-commons    reserved    some rights reserved
no-ai-training      training    may not be used (?:for|in) (?:the )?training (?:of )?(?:ai|artificial intelligence)
no-ai-training      mining      (?:including those|rights) for text and data mining
non-commercial      commercial  for (?:personal (?:and )?)?non commercial (?:use|purposes) only
research-only       research    for (?:academic |scientific )?research (?:use|purposes) only
"""

# Maps abbreviated Creative Commons license conditions to patterns for their full names.
_CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:s|atives|ative works)",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:s|atives|ative works)",
}
_CREATIVE_COMMONS_VERSIONS = ("", "-1.0", "-2.0", "-2.5", "-3.0", "-4.0")


def _identifier_to_words(identifier: str) -> str:
    return identifier.replace("-", " ").replace(".", " ")


def _parse_rule_table(table: str, kind: str, confidence: float) -> list[Rule]:
    rules = []
    for label, keyword, pattern in (
        line.split(maxsplit=2) for line in table.strip().splitlines()
    ):
        pattern = re.sub(r"\blicense", "licen[cs]e", pattern).replace(
            " ...", "(?: [^ ]+){0,12}?"
        )
        rules.append(Rule(label, keyword, pattern, kind, confidence))
    return rules


def _build_creative_commons_rules(
    keyword: str, template: str, kind: str, confidence: float
) -> list[Rule]:
    """Build a rule per license and version, substituting its conditions for ``{short}`` or ``{long}``."""
    return [
        Rule(
            f"cc-{short.replace(' ', '-')}{version}",
            keyword,
            template.format(short=short, long=long) + _identifier_to_words(version),
            kind,
            confidence,
        )
        for short, long in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    ]


RULES = (
    *(
        Rule(
            name,
            "spdx",
            f"spdx license identifier {_identifier_to_words(name)}(?: only| or later)?",
            "identifier",
            1.0,
        )
        for name in _SPDX_IDENTIFIERS.split()
    ),
    *_build_creative_commons_rules(
        "spdx", "spdx license identifier cc {short}", "identifier", 1.0
    ),
    *_parse_rule_table(_LICENSE_TEXT_PATTERNS, "text", 0.95),
    *_parse_rule_table(_NOTICE_PATTERNS, "notice", 0.9),
    *_parse_rule_table(_URL_PATTERNS, "link", 0.8),
    *_build_creative_commons_rules(
        "creativecommons", "creativecommons org licenses {short}", "link", 0.8
    ),
    *_parse_rule_table(_NAME_PATTERNS, "name", 0.7),
    *_build_creative_commons_rules("commons", "creative commons {long}", "name", 0.7),
    *_build_creative_commons_rules("cc", "cc {short}", "name", 0.7),
    *(
        Rule(label, phrase.split()[0], phrase, FAMILY, 0.6)
        for phrase, label in FAMILY_PHRASES.items()
    ),
    *_parse_rule_table(_HINT_PATTERNS, "hint", 0.4),
)
