"""Signatures of licences and notices.

A rule's pattern runs over a text's words in lower case, one space apart, with everything
but letters and digits gone: "Apache License, Version 2.0" reads "apache license version 2 0".
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """``pattern`` must match whole words; it is tried only on texts that have one of the words ``keywords``.

    ``keywords`` are separated by spaces; each spelling that the pattern accepts has one of them.

    Of overlapping detections the one of higher ``priority`` counts. A ``fixed`` rule's
    detections always count.
    """

    label: str
    pattern: str
    keywords: str
    priority: int
    score: float
    fixed: bool = False


# Label, words of the name as a pattern, words of which every spelling has one.
LICENSES = (
    ("apache-1.1", r"apache(?: software)? license(?: version)? 1 1", "apache"),
    ("apache-2.0", r"apache(?: software)? license(?: version)? 2(?: 0)?|apache 2 0", "apache"),
    ("mit", r"mit(?: expat)? licen[cs]e", "mit"),
    ("x11", r"x11 license", "x11"),
    ("isc", r"isc license", "isc"),
    ("0bsd", r"(?:0bsd|zero clause bsd) license", "0bsd bsd"),
    ("bsd-2-clause", r"(?:2 clause|simplified|freebsd) bsd license|bsd 2 clause(?: license)?", "bsd"),
    ("bsd-3-clause", r"(?:3 clause|new|revised|modified) bsd license|bsd 3 clause(?: license)?", "bsd"),
    ("bsd-4-clause", r"(?:4 clause|original|old) bsd license|bsd 4 clause(?: license)?", "bsd"),
    ("gpl-1.0", r"(?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v)? 1(?: 0)?|(?:gpl v?|gplv)1(?: 0)?", "general gpl gplv1"),
    ("gpl-2.0", r"(?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v)? 2(?: 0)?|(?:gpl v?|gplv)2(?: 0)?", "general gpl gplv2"),
    ("gpl-3.0", r"(?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v)? 3(?: 0)?|(?:gpl v?|gplv)3(?: 0)?", "general gpl gplv3"),
    ("lgpl-2.0", r"(?:gnu )?library general public licen[cs]e(?: version| v)? 2(?: 0)?", "library"),
    ("lgpl-2.1", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? 2 1", "lesser"),
    ("lgpl-3.0", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? 3(?: 0)?|(?:lgpl v?|lgplv)3(?: 0)?", "lesser lgpl lgplv3"),
    ("agpl-3.0", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? 3(?: 0)?|(?:agpl v?|agplv)3(?: 0)?", "affero agpl agplv3"),
    ("gfdl-1.2", r"(?:gnu )?free documentation licen[cs]e(?: version| v)? 1 2", "documentation"),
    ("gfdl-1.3", r"(?:gnu )?free documentation licen[cs]e(?: version| v)? 1 3", "documentation"),
    ("mpl-1.1", r"mozilla public licen[cs]e(?: version| v)? 1 1", "mozilla"),
    ("mpl-2.0", r"mozilla public licen[cs]e(?: version| v)? 2(?: 0)?", "mozilla"),
    ("epl-1.0", r"eclipse public licen[cs]e(?: version| v)? 1(?: 0)?", "eclipse"),
    ("epl-2.0", r"eclipse public licen[cs]e(?: version| v)? 2(?: 0)?", "eclipse"),
    ("cddl-1.0", r"common development and distribution licen[cs]e(?: version| v)? 1(?: 0)?", "distribution"),
    ("cpl-1.0", r"common public licen[cs]e(?: version| v)? 1(?: 0)?", "common"),
    ("eupl-1.2", r"european union public licen[cs]e(?: version| v)? 1 2", "european"),
    ("artistic-1.0", r"artistic licen[cs]e(?: version| v)? 1(?: 0)?", "artistic"),
    ("artistic-2.0", r"artistic licen[cs]e(?: version| v)? 2(?: 0)?", "artistic"),
    ("ms-pl", r"microsoft public licen[cs]e", "microsoft"),
    ("ms-rl", r"microsoft reciprocal licen[cs]e", "microsoft"),
    ("bsl-1.0", r"boost software licen[cs]e(?: version)?(?: 1(?: 0)?)?", "boost"),
    ("zlib", r"zlib(?: libpng)? licen[cs]e", "zlib"),
    ("openssl", r"openssl licen[cs]e", "openssl"),
    ("postgresql", r"postgresql licen[cs]e", "postgresql"),
    ("python-2.0", r"python software foundation licen[cs]e(?: version 2)?", "python"),
    ("php-3.01", r"php licen[cs]e(?: version)? 3 01", "php"),
    ("ruby", r"ruby licen[cs]e", "ruby"),
    ("unlicense", r"(?:the )?unlicense", "unlicense"),
    ("wtfpl", r"do what the fuck you want to public licen[cs]e", "want"),
    ("ofl-1.1", r"sil open font licen[cs]e(?: version)?(?: 1 1)?", "font"),
    ("odbl-1.0", r"open (?:data commons open )?database licen[cs]e", "database"),
    ("odc-by-1.0", r"open data commons attribution licen[cs]e", "commons"),
    ("pddl-1.0", r"public domain dedication and licen[cs]e", "dedication"),
    ("sspl-1.0", r"server side public licen[cs]e", "server"),
    ("busl-1.1", r"business source licen[cs]e(?: version)?(?: 1 1)?", "business"),
    ("elastic-2.0", r"elastic licen[cs]e(?: version)? 2(?: 0)?", "elastic"),
    ("cc0-1.0", r"(?:cc0|creative commons zero)(?: v?1 0)?(?: universal)?", "cc0 zero"),
    ("cc-by-3.0", r"(?:cc by|creative commons attribution)(?: licen[cs]e)? 3 0", "cc attribution"),
    ("cc-by-4.0", r"(?:cc by|creative commons attribution)(?: licen[cs]e)? 4 0", "cc attribution"),
    ("cc-by-sa-3.0", r"(?:cc by sa|creative commons attribution (?:sharealike|share alike))(?: licen[cs]e)? 3 0", "sa sharealike alike"),
    ("cc-by-sa-4.0", r"(?:cc by sa|creative commons attribution (?:sharealike|share alike))(?: licen[cs]e)? 4 0", "sa sharealike alike"),
    ("cc-by-nd-4.0", r"(?:cc by nd|creative commons attribution (?:noderivs|noderivatives|no derivatives))(?: licen[cs]e)? 4 0", "nd noderivs noderivatives derivatives"),
    ("cc-by-nc-4.0", r"(?:cc by nc|creative commons attribution (?:noncommercial|non commercial))(?: licen[cs]e)? 4 0", "nc noncommercial commercial"),
    ("cc-by-nc-sa-4.0", r"(?:cc by nc sa|creative commons attribution (?:noncommercial|non commercial) (?:sharealike|share alike))(?: licen[cs]e)? 4 0", "nc noncommercial commercial"),
    ("cc-by-nc-nd-4.0", r"(?:cc by nc nd|creative commons attribution (?:noncommercial|non commercial) (?:noderivs|noderivatives|no derivatives))(?: licen[cs]e)? 4 0", "nc noncommercial commercial"),
)

# Ways to refer to a licence: pattern around its name, priority, score.
_GRANT = r"(?:(?:re)?licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?"
FORMS = (
    (_GRANT + "(?:{name})", 4, 0.95),
    (r"(?:subject to|governed by|covered by|terms of) (?:the )?(?:{name})", 3, 0.8),
    (r"(?:{name})", 2, 0.6),
)

# Opening words of licence texts, and the notices that licences ask authors to put into their files.
_GPL = r"general public licen[cs]e as published by the free software foundation (?:either )?version"
TEXTS = (
    Rule("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
         "hereby", 4, 0.95),
    Rule("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
         "hereby", 4, 0.95),
    Rule("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution", 4, 0.9),
    Rule("bsd-3-clause", r"neither the name of [^.]{1,200}? nor the names of its contributors may be used to endorse or promote products",
         "endorse", 4, 0.9),
    *(Rule(f"{name}gpl-{version}.0", rf"gnu {words}{_GPL} {version}(?: 0)? of the licen[cs]e", "published", 5, 0.95)
      for name, words, versions in (("", "", (2, 3)), ("l", "lesser ", (3,)), ("a", "affero ", (3,))) for version in versions),
    Rule("lgpl-2.1", rf"gnu lesser {_GPL} 2 1 of the licen[cs]e", "published", 5, 0.95),
)

NOTICES = (
    Rule("public-domain", r"(?:released|dedicated|placed) (?:in|to|into) the public domain", "domain", 3, 0.8),
    Rule("copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?", "copyright", 1, 0.5),
    Rule("no-warranty", r"provided as is without warrant(?:y|ies) of any kind", "warranty warranties", 1, 0.4),
    Rule("proprietary", r"(?:strictly )?(?:confidential and proprietary|proprietary and confidential)", "proprietary", 3, 0.8),
    Rule("no-redistribution", r"(?:may not be|do not) (?:copied |reproduced |copy )?(?:or )?redistributed?", "not", 2, 0.6),
    Rule("licensed-material", r"used (?:with|by) permission", "permission", 1, 0.4),
)


def spdx_tag(label: str) -> Rule:
    """A tag such as "SPDX-License-Identifier: MIT"."""
    words = label.replace("-", " ").replace(".", " ")
    return Rule(label, f"spdx license identifier {words}(?: only| or later)?", "spdx", 5, 1.0)


def standard_rules() -> tuple[Rule, ...]:
    """All rules: each licence in each form and as a tag, then texts and notices."""
    forms = [Rule(label, form.format(name=name), keywords, priority, score)
             for label, name, keywords in LICENSES for form, priority, score in FORMS]
    return (*forms, *(spdx_tag(label) for label, _, _ in LICENSES), *TEXTS, *NOTICES)


def phrase(label: str, text: str, score: float = 0.5) -> Rule:
    """A rule for one phrase, whose detections always count."""
    return Rule(label, text, max(text.split(), key=len), 0, score, fixed=True)
