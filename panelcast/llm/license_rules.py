"""Signatures of software and content licences, as patterns over lower-case words parted by single blanks.

Licence names are combined with the ways in which texts refer to a licence; sentences
that are typical of one licence's own text come on top. Patterns hold no repetitions, so
the number of blanks in one bounds the words that it can match.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A pattern for ``label``, tried only on texts that have the word ``keyword``, which all its matches hold.

    Of two overlapping detections, one that lies within the other goes if its priority
    number isn't smaller. ``pinned`` detections always stay. ``weight`` (0 to 1) says how
    surely the words put the text under the licence.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float
    pinned: bool = False


#: Label, a word that is always in the name, and the name as it is written, without "license" at its end.
NAMES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mit-0", "attribution", "mit no attribution"),
    ("apache-1.1", "apache", "apache (?:software )?(?:license )?(?:version |v )?1 1"),
    ("apache-2", "apache", "apache (?:software )?(?:license )?(?:version |v )?(?:2 0|2|v2 0|v2)"),
    ("apache", "apache", "apache(?: software)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|freebsd|(?:bsd 2|2|two) clause(?: bsd)?)"),
    ("bsd-3-clause", "bsd", "(?:(?:new|modified|revised) bsd|bsd 3 clause|(?:3|three) clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|(?:4|four) clause bsd)"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("0bsd", "bsd", "(?:0|zero) clause bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("libpng", "libpng", "libpng"),
    ("gpl-2", "general", "(?:gnu )?general public license (?:gpl )?(?:version |v )?(?:2 0|2|v2)"),
    ("gpl-3", "general", "(?:gnu )?general public license (?:gpl )?(?:version |v )?(?:3 0|3|v3)"),
    ("gpl", "general", "(?:gnu )?general public"),
    ("gpl-2", "gpl", "(?:gnu )?gpl (?:version |v )?(?:2 0|2)"),
    ("gpl-3", "gpl", "(?:gnu )?gpl (?:version |v )?(?:3 0|3)"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license (?:lgpl )?(?:version |v )?(?:2 1|v2 1)"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public license (?:lgpl )?(?:version |v )?(?:3 0|3|v3)"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl-2", "library", "(?:gnu )?library general public"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl (?:version |v )?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl (?:version |v )?(?:3 0|3)"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3", "affero", "(?:gnu )?affero general public license (?:agpl )?(?:version |v )?(?:3 0|3|v3)"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("agpl-3", "agpl", "(?:gnu )?agpl (?:version |v )?(?:3 0|3)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:mpl )?(?:version |v )?1 1"),
    ("mpl-2", "mozilla", "mozilla public license (?:mpl )?(?:version |v )?(?:2 0|2|v2)"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl-2", "mpl", "mpl (?:version |v )?(?:2 0|2)"),
    ("epl-1", "eclipse", "eclipse public license (?:epl )?(?:version |v )?1 0"),
    ("epl-2", "eclipse", "eclipse public license (?:epl )?(?:version |v )?2 0"),
    ("epl", "eclipse", "eclipse public"),
    ("edl", "eclipse", "eclipse distribution"),
    ("cddl", "cddl", "cddl"),
    ("cddl", "development", "common development and distribution"),
    ("cpl", "common", "common public"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "european", "european union public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "reciprocal", "microsoft reciprocal"),
    ("artistic-2", "artistic", "artistic license (?:version )?2 0"),
    ("artistic", "artistic", "artistic"),
    ("boost", "boost", "boost(?: software)?"),
    ("python", "python", "python software foundation"),
    ("php", "php", "php"),
    ("ruby", "ruby", "ruby"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl", "font", "(?:sil )?open font"),
    ("odbl", "database", "open database"),
    ("odc-by", "odc", "odc (?:by|attribution)"),
    ("cc0", "cc0", "(?:creative commons )?cc0"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cc-by-nc-nd", "nd", "cc by nc nd"),
    ("cc-by-nc-sa", "sa", "cc by nc sa"),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nd", "nd", "cc by nd"),
    ("cc-by-sa", "sa", "cc by sa"),
    ("cc-by", "cc", "cc by"),
    ("cc-by-nc-nd", "noderivatives", "creative commons attribution (?:non commercial|noncommercial) noderivatives"),
    ("cc-by-nc-sa", "sharealike", "creative commons attribution (?:non commercial|noncommercial) sharealike"),
    ("cc-by-nc", "commons", "creative commons attribution (?:non commercial|noncommercial)"),
    ("cc-by-nd", "noderivatives", "creative commons attribution noderivatives"),
    ("cc-by-sa", "commons", "creative commons attribution (?:share alike|sharealike)"),
    ("cc-by", "commons", "creative commons attribution"),
    ("cc", "commons", "creative commons"),
]

#: Priority, weight and words around a name: a grant, a tag for tools, and the bare name followed by "license".
WORDINGS = [
    (1, 0.95, "(?:licensed|released|distributed|available|published|provided|covered|redistributed|modified|offered|shared) "
              "(?:under|by) (?:(?:the|a|an) )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?"),
    (0, 1.0, "spdx license identifier {name}(?: only| or later)?"),
    (2, 0.7, "{name} licen[cs]e"),
]

#: Sentences from the licences' own texts and notices: label, keyword, words.
SENTENCES = [
    ("mit", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "sublicense", "use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("boost", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2", "compliance", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gpl-2", "option", "either version 2 of the license or at your option any later version"),
    ("gpl-3", "option", "either version 3 of the license or at your option any later version"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("mpl-2", "source", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "contents", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("zlib", "altered", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(?:dedicated|released|placed) (?:to|into|in) the public domain"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("ofl", "font", "this font software is licensed under the sil open font license"),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|distribution|use) (?:of this (?:file|work|software|document) )?(?:is )?(?:strictly )?prohibited"),
    ("proprietary", "consent", "may not be reproduced (?:or distributed )?without (?:the )?(?:prior )?(?:written )?(?:permission|consent)"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
]


def pinned(label: str, phrase: str) -> Signature:
    """A plain phrase whose label always stays."""
    return Signature(label, max(phrase.split(), key=len), phrase, 0, 0.9, True)


#: Phrases that always count.
PHRASES = [pinned("mit", "under the mit license"), pinned("apache-2", "apache license version 2"), pinned("cc-by-nc", "cc by nc")]

SIGNATURES = (
    PHRASES
    + [Signature(label, word, words.format(name=name), rank, weight) for label, word, name in NAMES for rank, weight, words in WORDINGS]
    + [Signature(label, word, name, 2, 0.7) for label, word, name in NAMES if label.startswith("cc-by-")]  # names that stand alone
    + [Signature(label, word, words, 1, 0.9 if label != "all-rights-reserved" else 0.5) for label, word, words in SENTENCES]
)
