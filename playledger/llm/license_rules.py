"""Detection rules for well-known licenses and rights statements.

Patterns match whole words in normalized text, which is lowercased with each run of ASCII punctuation and whitespace
collapsed to one space: "GPL-2.0+" becomes "gpl 2 0". The word in angle brackets is the rule's keyword. Every match
contains it, so the rule is skipped for texts that don't.
"""

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. `score` is the confidence in its label. Matches of `is_base` rules are never suppressed."""

    label: str
    keyword: str
    pattern: str
    score: float
    is_base: bool = False


def parse_rules(table: str, score: float, is_base: bool = False) -> list[Rule]:
    """Parse one rule per line: a label followed by a pattern containing exactly one `<keyword>`."""
    rules = []
    for line in table.strip().splitlines():
        label, marked_pattern = line.split(maxsplit=1)
        prefix, keyword, suffix = re.split("[<>]", marked_pattern)
        rules.append(Rule(label, keyword, prefix + keyword + suffix, score, is_base))
    return rules


# Literal phrases that are always reported, regardless of overlapping matches.
_BASE_PHRASES = """
mit             under the <mit> license
apache-2        <apache> license version 2
cc-by-nc        <cc> by nc
"""

# SPDX tags and license URLs.
_SPDX_IDENTIFIERS = r"""
0bsd            <spdx> license identifier 0bsd
agpl-3          <spdx> license identifier agpl 3 0( only| or later)?
apache-2        <spdx> license identifier apache 2 0
artistic-2      <spdx> license identifier artistic 2 0
boost-1         <spdx> license identifier bsl 1 0
bsd-2-clause    <spdx> license identifier bsd 2 clause
bsd-3-clause    <spdx> license identifier bsd 3 clause
cc0             <spdx> license identifier cc0 1 0
epl-2           <spdx> license identifier epl 2 0
gpl-2           <spdx> license identifier gpl 2 0( only| or later)?
gpl-3           <spdx> license identifier gpl 3 0( only| or later)?
isc             <spdx> license identifier isc
lgpl-2.1        <spdx> license identifier lgpl 2 1( only| or later)?
lgpl-3          <spdx> license identifier lgpl 3 0( only| or later)?
mit             <spdx> license identifier mit
mit-0           <spdx> license identifier mit 0
mpl-2           <spdx> license identifier mpl 2 0
unlicense       <spdx> license identifier unlicense
zlib            <spdx> license identifier zlib
agpl-3          <gnu> org licenses agpl( 3 0)?
apache-2        <apache> org licenses license 2 0
boost-1         <boost> org license 1 0 txt
bsd-2-clause    <opensource> org licenses? bsd 2 clause
bsd-3-clause    <opensource> org licenses? bsd 3 clause
cc-by           <creativecommons> org licenses by \d \d
cc-by-nc        <creativecommons> org licenses by nc \d \d
cc-by-nc-nd     <creativecommons> org licenses by (nc nd|nd nc) \d \d
cc-by-nc-sa     <creativecommons> org licenses by nc sa \d \d
cc-by-nd        <creativecommons> org licenses by nd \d \d
cc-by-sa        <creativecommons> org licenses by sa \d \d
cc0             <creativecommons> org publicdomain zero 1 0
epl-1           <eclipse> org legal epl v10
epl-2           <eclipse> org legal epl (2 0|v20)
gfdl            <gnu> org (licenses|copyleft) fdl
gpl-2           <gnu> org licenses (old licenses )?gpl 2 0
gpl-3           <gnu> org licenses gpl 3 0
lgpl-2.1        <gnu> org licenses (old licenses )?lgpl 2 1
lgpl-3          <gnu> org licenses lgpl 3 0
mit             <opensource> org licenses? mit( license)?
mpl-2           <mozilla> org (en us )?mpl 2 0
odbl            <opendatacommons> org licenses odbl
odc-by          <opendatacommons> org licenses by
ofl-1.1         scripts <sil> org ofl
pddl            <opendatacommons> org licenses pddl
public-domain   <creativecommons> org publicdomain mark 1 0
unlicense       <unlicense> org
"""

# Phrases from the license texts. A longer variant contains the shorter one and therefore suppresses it.
_LICENSE_TEXT_PHRASES = r"""
0bsd            distribute this software for any purpose with or without fee is <hereby> granted the software is
agpl-3          <remote> network interaction use with the gnu general public license
apache-2        licensed to the <apache> software foundation asf under one or more contributor license agreements
artistic-1      the copyright holder maintains some <semblance> of artistic control
beerware        you can buy (me|us) a <beer> in return
boost-1         permission is <hereby> granted free of charge to any person or organization obtaining a copy
bsd             <redistribution> and use in source and binary forms
bsd-2-clause    <redistribution> and use in source and binary forms( \S+){1,45} in binary form must reproduce
bsd-3-clause    <redistribution> and use in source and binary forms( \S+){1,100} to endorse or promote products
bsd-4-clause    <redistribution> and use in source( \S+){1,85} all advertising materials( \S+){1,70} or promote products
cc0             has <waived> all copyright and related or neighbou?ring rights
cddl            subject to the terms of the common development and <distribution> license
curl            with or without fee is <hereby> granted( \S+){1,50} noninfringement of third party rights
fsf-permissive  are permitted in any medium without <royalty> provided the copyright notice and this notice
gfdl            with no <invariant> sections (with )?no front cover texts
hpnd            and its documentation for any purpose and without fee is <hereby> granted
isc             distribute this software for any purpose with or without fee is <hereby> granted provided that
json            the software shall be used for good not <evil>
mit             permission is <hereby> granted free of charge to any person obtaining a copy of this software
mpl-1.1         the contents of this file are subject to the <mozilla> public license version 1 1
mpl-2           this source code form is subject to the terms of the <mozilla> public license v 2 0
ncsa            to deal with the software without <restriction> including without limitation
openssl         includes software developed by the <openssl> project
postgresql      for any purpose without fee and without a written agreement is <hereby> granted
unlicense       this is free and <unencumbered> software released into the public domain
w3c             by obtaining (using )?and or copying this work you the <licensee> agree
x11             the name of the x <consortium> shall not be used in advertising
zlib            the origin of this software must not be <misrepresented>
"""

# License names that identify a specific version or variant.
_FULL_NAMES = r"""
afl-3           <academic> free licen[cs]e (afl )?(version |v ?)?3( 0)?
agpl-1          <affero> general public licen[cs]e (version |v ?)?1( 0)?
agpl-3          (gnu )?<affero> (general public licen[cs]e|gpl) (agpl )?(version |v ?)?3( 0)?
agpl-3          gnu <affero> general public licen[cs]e as published by the free software foundation (either )?version 3
agpl-3          (gnu )?<agpl> (version |v ?)?3( 0)?( licen[cs]e)?
agpl-3          <agplv3>
apache-1.1      <apache> (software )?licen[cs]e (version |v ?)?1 1
apache-2        <apache> (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2        <apache> v?2( 0)? licen[cs]ed?
apache-2        (licen[cs]e|licen[cs]ed under( the)?) <apache> v?2( 0)?( licen[cs]e)?
artistic-1      <artistic> licen[cs]e (version |v ?)?1( 0)?
artistic-2      <artistic> licen[cs]e (version |v ?)?2( 0)?
blueoak-1       blue <oak> model licen[cs]e
boost-1         <boost> software licen[cs]e
bsd-2-clause    (simplified|(2|two) clause) <bsd>( licen[cs]e)?
bsd-2-clause    <bsd> (2|two) clause
bsd-2-clause    <freebsd> licen[cs]e
bsd-3-clause    (new|revised|modified) <bsd> licen[cs]e
bsd-3-clause    (3|three) clause <bsd>( licen[cs]e)?
bsd-3-clause    <bsd> (3|three) clause
bsd-4-clause    (original|(4|four) clause) <bsd> licen[cs]e
bsd-4-clause    <bsd> (4|four) clause
0bsd            (0|zero) clause <bsd>( licen[cs]e)?
0bsd            <bsd> (0|zero) clause
busl-1.1        <business> source licen[cs]e
cc-by           creative <commons> (attribution|namensnennung|atribución|reconocimiento|paternité)
cc-by           <cc> by (\d \d|licen[cs]ed?)
cc-by-nc        creative <commons> attribution non ?commercial
cc-by-nc        creative <commons> (namensnennung nicht ?kommerziell|(atribución|reconocimiento) no ?comercial)
cc-by-nc        creative <commons> (attribution|paternité) pas d utilisation commerciale
cc-by-nc-nd     (creative commons )?<attribution> non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-nd     <cc> by (nc nd|nd nc)
cc-by-nc-sa     (creative commons )?<attribution> non ?commercial share ?alike
cc-by-nc-sa     <cc> by nc sa
cc-by-nd        (creative commons )?<attribution> no ?deriv(s|atives|ative works)
cc-by-nd        <cc> by nd
cc-by-sa        (creative commons )?<attribution> share ?alike
cc-by-sa        (creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-sa        (creative commons )?attribution <partage> dans les mêmes conditions
cc-by-sa        creative <commons> (atribución|reconocimiento) compartir ?igual
cc-by-sa        <cc> by sa
cc0             <cc0> (1 0|licen[cs]ed?|universal|public domain)
cc0             creative <commons> (zero|cc0)
cddl            common development and <distribution> licen[cs]e
cddl            <cddl> ((version |v ?)?1( [01])?|licen[cs]e)
cdla-permissive community data licen[cs]e <agreement> permissive
cdla-sharing    community data licen[cs]e <agreement> sharing
cecill          <cecill> (free software licen[cs]e|licen[cs]e|(version |v ?)?2( [01])?)
cecill-b        <cecill> b
cecill-c        <cecill> c
cern-ohl        <cern> (open hardware licen[cs]e|ohl)
commons-clause  <commons> clause (licen[cs]e condition|restriction)
cpal-1          common public <attribution> licen[cs]e
cpl-1           common public <license>
ecl-2           <educational> community licen[cs]e
edl-1           <eclipse> distribution licen[cs]e
elastic-2       <elastic> licen[cs]e (version |v ?)?2( 0)?
epl-1           <eclipse> public licen[cs]e (version |v ?)?1( 0)?
epl-1           <epl> (v ?)?1 0
epl-2           <eclipse> public licen[cs]e (version |v ?)?2( 0)?
epl-2           <epl> (v ?)?2 0
etalab          licence <ouverte> (open licence|etalab|(version )?[12] 0)
eupl            <european> union public licen[cs]e
eupl            <eupl> (version |v ?)?1 [012]
dl-de           <datenlizenz> deutschland
free-art        licence art <libre>
gfdl            <gnu> (free documentation licen[cs]e|fdl)
gfdl            <gfdl> ((version |v ?)?1 [123]|licen[cs]ed?)
gpl-1           <gnu> general public licen[cs]e (version |v ?)1( 0)?
gpl-2           (gnu )?general <public> licen[cs]e (gpl )?(version |v ?)?2( 0)?
gpl-2           <gnu> general public licen[cs]e as published by the free software foundation (either )?version 2
gpl-2           version 2 of the <gnu> general public licen[cs]e
gpl-2           (gnu )?<gpl> (version |v ?)?2( 0)?( licen[cs]e)?
gpl-2           <gplv2>
gpl-3           (gnu )?general <public> licen[cs]e (gpl )?(version |v ?)?3( 0)?
gpl-3           <gnu> general public licen[cs]e as published by the free software foundation (either )?version 3
gpl-3           version 3 of the <gnu> general public licen[cs]e
gpl-3           (gnu )?<gpl> (version |v ?)?3( 0)?( licen[cs]e)?
gpl-3           <gplv3>
hippocratic     <hippocratic> licen[cs]e
ipl-1           <ibm> public licen[cs]e
isc             <isc> licen[cs]ed?
lgpl-2          (gnu )?<library> general public licen[cs]e( (version |v ?)?2( 0)?)?
lgpl-2.1        (gnu )?<lesser> general public licen[cs]e (lgpl )?(version |v ?)?2( 1)?
lgpl-2.1        gnu <lesser> general public licen[cs]e as published by the free software foundation (either )?version 2
lgpl-2.1        (gnu )?<lgpl> (version |v ?)?2 1( licen[cs]e)?
lgpl-2.1        <lgplv2> 1
lgpl-3          (gnu )?<lesser> general public licen[cs]e (lgpl )?(version |v ?)?3( 0)?
lgpl-3          gnu <lesser> general public licen[cs]e as published by the free software foundation (either )?version 3
lgpl-3          (gnu )?<lgpl> (version |v ?)?3( 0)?( licen[cs]e)?
lgpl-3          <lgplv3>
lppl            <latex> project public licen[cs]e
miros           <miros> licen[cs]e
mit             <mit> (x11 |expat |style )?licen[cs]ed?
mit             <expat> licen[cs]e
mit             (bajo la licencia|sous (la )?licence) <mit>
mit             unter der <mit> lizenz
mit-0           <mit> no attribution
mpl-1.1         <mozilla> public licen[cs]e (mpl )?(version |v ?)?1 1
mpl-1.1         <mpl> (v ?)?1 1
mpl-2           <mozilla> public licen[cs]e (mpl )?(version |v ?)?2( 0)?
mpl-2           <mpl> (v ?)?2 0
ms-pl           <microsoft> public licen[cs]e
ms-rl           <microsoft> reciprocal licen[cs]e
mulan-psl       <mulan> (permissive software licen[cs]e|psl)
nasa-1.3        <nasa> open source agreement
ncsa            <ncsa> open source licen[cs]e
odbl            open <database> licen[cs]e
odbl            <odbl> ((v ?)?1 0|licen[cs]ed?)
odc-by          open data <commons> attribution licen[cs]e
ofl-1.1         (sil )?open <font> licen[cs]e
ogl             open <government> licen[cs]e
openldap        <openldap> public licen[cs]e
openrail        <openrail> (m|licen[cs]e)
openssl         <openssl> licen[cs]e
opl             open <publication> licen[cs]e
osl-3           open <software> licen[cs]e (osl )?(version |v ?)?3( 0)?
pddl            public domain <dedication> (and )?licen[cs]e
php-3           <php> licen[cs]e (version |v ?)?3( 01?)?
polyform-nc     <polyform> noncommercial licen[cs]e
polyform-shield <polyform> shield licen[cs]e
postgresql      <postgresql> licen[cs]e
psf-2           <python> software foundation licen[cs]e
qpl-1           q <public> licen[cs]e
rpl             <reciprocal> public licen[cs]e
ruby            under the (same terms as )?<ruby> (licen[cs]e|itself)
perl            under the same terms as <perl> itself
sleepycat       <sleepycat> (public )?licen[cs]e
sspl-1          <server> side public licen[cs]e
apsl-2          <apple> public source licen[cs]e
unicode         <unicode> (inc )?licen[cs]e (agreement|v3)
unlicense       under the <unlicense>
upl-1           universal <permissive> licen[cs]e
vim             <vim> licen[cs]e
w3c             <w3c> (software (and document |notice and )?|document )licen[cs]e
wtfpl           <wtfpl>
zlib            <zlib> (libpng )?licen[cs]e
zpl             <zope> public licen[cs]e
"""

# Unversioned license families and rights statements.
_STATEMENTS = r"""
agpl            (gnu )?<affero> general public licen[cs]e
apache          <apache> (software )?licen[cs]e
artistic        (perl|under the) <artistic> licen[cs]e
bsd             <bsd> (style |like )?licen[cs]e
cc              creative <commons> (licen[cs]e|lizenz)
epl             <eclipse> public licen[cs]e
gpl             (gnu )?general <public> licen[cs]e
gpl             gnu <gpl>
gpl             <gpl> licen[cs]ed?
lgpl            (gnu )?<lesser> general public licen[cs]e
lgpl            gnu <lgpl>
mpl             <mozilla> public licen[cs]e
no-ai-training  (may|must) not be used (for|in) (the )?<training> (of )?(ai|artificial intelligence|machine learning)
no-ai-training  rights for text and data <mining>( \S+){0,6} are reserved
non-commercial  for (personal |educational |research )?(and )?non <commercial> (use|purposes) only
non-commercial  not for <commercial> use
proprietary     all rights <reserved>
proprietary     alle rechte <vorbehalten>
proprietary     tous <droits> r(é|e)serv(é|e)s
proprietary     todos los derechos <reservados>
proprietary     todos os direitos <reservados>
proprietary     tutti i diritti (sono )?<riservati>
proprietary     alle rechten <voorbehouden>
proprietary     все права <защищены>
proprietary     <proprietary> and confidential
proprietary     unauthori[sz]ed <copying> of this (file|software|document)( \S+){0,6} prohibited
proprietary     no part of this (book|publication|work|document) may be <reproduced>
proprietary     may not be (published broadcast rewritten or |copied or )?<redistributed>
public-domain   (released|dedicated|placed) (in|into|to) the public <domain>
public-domain   this (work|file|code|software|text|image) is in the public <domain>
public-domain   dieses werk ist <gemeinfrei>
public-domain   a work of the (united states|u s) (federal )?<government>
"""

RULES = (
    *parse_rules(_SPDX_IDENTIFIERS, 1.0),
    *parse_rules(_LICENSE_TEXT_PHRASES, 0.95),
    *parse_rules(_BASE_PHRASES, 0.9, is_base=True),
    *parse_rules(_FULL_NAMES, 0.85),
    *parse_rules(_STATEMENTS, 0.6),
)
