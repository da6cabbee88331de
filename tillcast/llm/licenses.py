"""License detection with ordered signature rules, in built-in DataFrame functions only.

A text is turned into lower-case words joined by single blanks.  Each rule is a
regular expression whose keyword the text must hold; texts without any
keyword are never normalised.  Where detections overlap, one that lies inside
another is dropped, and of two equal ones the rule with the better rank stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label, SPDX identifier as words, keywords (any text naming the license has one of them), and the license's name as a
#: regular expression over words.
LICENSES = (
    ("afl-3", "afl 3 0", "academic free|afl", "academic free license(?: (?:version|v))? 3(?: 0)?"),
    ("agpl-3", "agpl 3 0", "affero|agpl",
     "(?:gnu )?(?:affero general public license|agpl)(?: (?:version|v))? ?(?:v?3)(?: 0)?"),
    ("apache-1.1", "apache 1 1", "apache", "apache(?: software)? license(?: version)? 1 1"),
    ("apache-2", "apache 2 0", "apache", "apache(?: software)? license(?: (?:version|v))? 2(?: 0)?"),
    ("artistic-2", "artistic 2 0", "artistic", "artistic license(?: version)? 2(?: 0)?"),
    ("bsd-2-clause", "bsd 2 clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd 3 clause", "bsd", "(?:new bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsl-1", "bsl 1 0", "boost software|bsl", "boost software license(?: version)?(?: 1 0)?"),
    ("cc-by", "cc by 4 0", "creative commons|cc by",
     "(?:creative commons attribution|cc by)(?: [1-4] 0)?(?: international)?(?: license)?"),
    ("cc-by-nc", "cc by nc 4 0", "creative commons|cc by",
     "(?:creative commons attribution non ?commercial|cc by nc)(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc by nc nd 4 0", "creative commons|cc by",
     "(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd)(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc by nc sa 4 0", "creative commons|cc by",
     "(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)(?: [1-4] 0)?"),
    ("cc-by-nd", "cc by nd 4 0", "creative commons|cc by",
     "(?:creative commons attribution no ?deriv(?:ative)?s|cc by nd)(?: [1-4] 0)?"),
    ("cc-by-sa", "cc by sa 4 0", "creative commons|cc by",
     "(?:creative commons attribution share ?alike|cc by sa)(?: [1-4] 0)?"),
    ("cc0", "cc0 1 0", "creative commons|cc0", "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?"),
    ("cddl-1", "cddl 1 0", "common development|cddl",
     "(?:common development and distribution license|cddl)(?: (?:version )?1 0)?"),
    ("epl-2", "epl 2 0", "eclipse public|epl", "eclipse public license(?: (?:version|v))? 2(?: 0)?"),
    ("eupl-1.2", "eupl 1 2", "european union|eupl", "(?:european union public licen[cs]e|eupl)(?: (?:version|v))? ?1 2"),
    ("gfdl", "gfdl 1 3", "free documentation|gfdl", "(?:gnu )?free documentation license(?: version 1 [1-3])?"),
    ("gpl-2", "gpl 2 0", "general public license|gpl",
     "(?:gnu )?(?:general public license|gpl)(?: (?:version|v))? ?(?:v?2)(?: 0)?"),
    ("gpl-3", "gpl 3 0", "general public license|gpl",
     "(?:gnu )?(?:general public license|gpl)(?: (?:version|v))? ?(?:v?3)(?: 0)?"),
    ("isc", "isc", " isc ", "isc license"),
    ("lgpl-2.1", "lgpl 2 1", "general public license|lgpl",
     "(?:gnu )?(?:lesser general public license|lgpl)(?: (?:version|v))? ?(?:v?2 1)"),
    ("lgpl-3", "lgpl 3 0", "general public license|lgpl",
     "(?:gnu )?(?:lesser general public license|lgpl)(?: (?:version|v))? ?(?:v?3)(?: 0)?"),
    ("mit", "mit", " mit | expat ", "(?:mit|expat) licen[cs]e"),
    ("mpl-2", "mpl 2 0", "mozilla|mpl", "mozilla public license(?: (?:version|v))? 2(?: 0)?"),
    ("odbl-1", "odbl 1 0", "open database|odbl", "(?:open database license|odbl)(?: (?:version |v)?1 0)?"),
    ("ofl-1.1", "ofl 1 1", "open font|ofl", "sil open font license(?: version)?(?: 1 1)?"),
    ("python-2", "python 2 0", "python", "python software foundation license(?: version)?(?: 2)?"),
    ("unlicense", "unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "want to public license|wtfpl", "do what the fuck you want to public license|wtfpl"),
    ("zlib", "zlib", "zlib", "zlib license"),
)
#: Notices without a license name: label, keyword and expression.
NOTICES = (
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("public-domain", "public domain", "(?:released into|dedicated to|in) the public domain"),
    ("unnamed-license", " under ", "(?:licensed|released|distributed) under (?:the|a|an) [^ ]+ licen[cs]e"),
)
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_FREE = "is free software you can redistribute it and or modify it under the terms of the gnu"
_FSF = "general public license as published by the free software foundation (?:either )?version"
#: Sentences of the licenses themselves: label, words that any match has, and expression.
WORDINGS = (
    ("mit", "hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files"),
    ("bsl-1", "hereby granted free of charge",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license"),
    ("apache-1.1", "redistribution and use", _BSD + ".{0,2500}? may not be called apache"),
    ("bsd-4-clause", "redistribution and use", _BSD + ".{0,1500}? all advertising materials mentioning features"),
    ("bsd-3-clause", "redistribution and use",
     _BSD + "(?!.{0,1500} all advertising materials).{0,1500}? to endorse or promote products"),
    ("bsd-2-clause", "redistribution and use", _BSD + "(?!.{0,1500} (?:all advertising materials|to endorse or promote))"),
    ("isc", "with or without fee",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
     "granted provided that"),
    ("0bsd", "with or without fee",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
     "granted(?! provided)"),
    ("postgresql", "without a written agreement",
     "permission to use copy modify and distribute this software and its documentation for any purpose without fee and "
     "without a written agreement is hereby granted"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("apache-2", "agreed to in writing",
     "unless required by applicable law or agreed to in writing software distributed under the license is distributed on "
     "an as is basis"),
    ("gpl-2", "is free software", f"{_FREE} {_FSF} 2"),
    ("gpl-3", "is free software", f"{_FREE} {_FSF} 3"),
    ("lgpl-2.1", "is free software", f"{_FREE} lesser {_FSF} 2 1"),
    ("lgpl-3", "is free software", f"{_FREE} lesser {_FSF} 3"),
    ("agpl-3", "is free software", f"{_FREE} affero {_FSF} 3"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ofl-1.1", "font software", "neither the font software nor any of its individual components"),
    ("cc0", "waived all copyright", "waived all copyright and related or neighbou?ring rights"),
    ("wtfpl", "you just do what", "you just do what the fuck you want to"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("beerware", "buy me a beer", "you can buy me a beer in return"),
)
#: Names without a version, and further licenses, in the same form.
NAMES = (
    ("gpl", "general public license", "(?:gnu )?general public license"), ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "general public license", "(?:gnu )?(?:lesser|library) general public license"), ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", "(?:gnu )?affero general public license"), ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", "apache(?: software)? licen[cs]e"), ("artistic", "artistic", "artistic licen[cs]e"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"), ("epl", "eclipse", "eclipse public license"),
    ("mpl", "mozilla", "mozilla public license"), ("creative-commons", "creative commons", "creative commons licen[cs]e"),
    ("eupl", "european union", "european union public licen[cs]e"), ("afl", "academic free", "academic free license"),
    ("epl-1", "eclipse", "eclipse public license(?: (?:version|v))? 1(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: (?:version|v))? 1 1"),
    ("ms-pl", "microsoft", "microsoft public license"), ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("cpl-1", "common public", "common public license(?: (?:version )?1 0)?"), ("ipl-1", "ibm public", "ibm public license"),
    ("osl-3", "open software", "open software license(?: (?:version|v))?(?: 3 0)?"), ("php-3", "php", "php license"),
    ("postgresql", "postgresql", "postgresql license"), ("openssl", "openssl", "openssl license"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license"), ("ruby", "ruby", "ruby license"),
    ("cecill", "cecill", "cecill(?: free software)? license"), ("qpl-1", "q public", "q public license"),
    ("sspl-1", "server side", "server side public license"), ("busl-1.1", "business source", "business source license"),
    ("odc-by", "open data commons", "open data commons attribution license"), ("x11", "x11", "x11 license"),
    ("vim", "vim", "vim license"), ("latex", "latex", "latex project public license"), ("ogl", "government", "open government licen[cs]e"),
    ("ecl-2", "educational community", "educational community license(?: (?:version|v))?(?: 2(?: 0)?)?"),
    ("upl-1", "universal permissive", "universal permissive license(?: (?:version |v)?1(?: 0)?)?"),
    ("apsl-2", "apple public", "apple public source license(?: (?:version |v)?2(?: 0)?)?"),
    ("rpl-1.5", "reciprocal public", "reciprocal public license(?: (?:version |v)?1 5)?"),
    ("cpal-1", "common public attribution", "common public attribution license(?: (?:version |v)?1(?: 0)?)?"),
    ("pddl-1", "public domain dedication", "(?:open data commons )?public domain dedication and license"),
    ("cdla-permissive", "community data", "community data license agreement permissive"),
    ("cdla-sharing", "community data", "community data license agreement sharing"),
    ("mulan-psl-2", "mulan", "mulan (?:permissive software license|psl)(?: (?:version |v)?2)?"),
    ("zpl-2.1", "zope", "zope public license(?: (?:version |v)?2 1)?"), ("w3c", "w3c", "w3c software(?: notice and)? license"),
    ("blue-oak-1", "blue oak", "blue oak model license(?: 1 0 0)?"), ("elastic-2", "elastic", "elastic license(?: (?:version |v)?2(?: 0)?)?"),
    ("polyform", "polyform", "polyform [a-z]+(?: [a-z]+)? license"), ("sleepycat", "sleepycat", "sleepycat license"),
    ("freetype", "freetype", "freetype(?: project)? license"), ("libpng", "libpng", "libpng license"),
    ("unicode", "unicode", "unicode license"), ("curl", "curl", "curl license"), ("bzip2", "bzip2", "bzip2 license"),
    ("hippocratic", "hippocratic", "hippocratic license"), ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)? license"),
)
#: Any rule needs one of these in the lower-case text.
KEYWORDS = ("licen", "spdx", "rights reserved", "public domain", "cc by", "cc-by", "cc0", "gpl", "wtfpl", "cddl",
            "eupl", "odbl", "bsd", "hereby", "redistribution", "altered", "unencumbered", "waived", "font software", "fuck",
            "evil", "beer")
_GRANT = "(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?(?:gnu )?"

#: Phrases that are always counted, by label.
BASE_PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def signature_rules() -> list[tuple[str, int, float, str, str]]:
    """Label, rank (lower wins), confidence, expression and keywords of every rule, best rank first."""
    rules = []
    # Up to three identifiers before another one, as in "License: MIT OR Apache-2.0".
    other = f"(?:{'|'.join(identifier for _, identifier, _, _ in LICENSES)})(?: or later| only)? (?:or|and) "
    listed = f"(?<= licen[cs]e (?:identifier )?{other}(?:{other})?(?:{other})?)"
    for label, identifier, keywords, name in LICENSES:
        short = identifier.removesuffix(" 0") + "(?: 0)?" if identifier.endswith(" 0") else identifier
        rules += [(label, 1, 1.0, f"spdx license identifier {identifier}", keywords),
                  (label, 1, 0.9, f"{listed}{identifier}", keywords),
                  (label, 2, 0.95, f"{_GRANT}(?:{name})", keywords),
                  (label, 3, 0.8, f"(?:{name})", keywords),
                  (label, 3, 0.8, f"(?:licen(?:[cs]ed?|cia) {short}|{short} licen[cs]ed?)", keywords)]
    rules += [(label, 2, 0.95, expression, keyword) for label, keyword, expression in WORDINGS]
    rules += [(label, 3, 0.7, expression, keyword) for label, keyword, expression in NAMES]
    rules += [(label, 4, 0.5, expression, keyword) for label, keyword, expression in NOTICES]
    return sorted(rules, key=lambda rule: rule[1])


def _detections(words: Column) -> Column:
    """Every match of every rule: first and last character, rank, label and confidence."""
    by_keywords: dict[str, list[Column]] = {}
    for label, rank, sure, expression, keywords in signature_rules():
        by_keywords.setdefault(keywords, []).append(F.struct(
            F.lit(label).alias("label"), F.lit(rank).alias("rank"), F.lit(sure).alias("sure"),
            F.lit(f"(?<= ){expression}(?= )").alias("expression")))
    groups = F.array(*(F.struct(F.array(*map(F.lit, keywords.split("|"))).alias("keywords"), F.array(*rules).alias("rules"))
                       for keywords, rules in by_keywords.items()))
    held = F.filter(groups, lambda group: F.exists(group.keywords, lambda keyword: words.contains(keyword)))

    def matches(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule.expression, F.lit(0))
        pieces = F.split(words, rule.expression)

        def place(match: Column, k: Column) -> Column:
            before = F.aggregate(F.slice(pieces, 1, k + 1), F.lit(0), lambda n, x: n + F.length(x))
            begin = F.aggregate(F.slice(found, 1, k), before, lambda n, x: n + F.length(x))
            return F.struct(begin.alias("begin"), (-begin - F.length(match)).alias("minus_end"),
                            rule["rank"].alias("rank"), rule.label.alias("label"), rule.sure.alias("sure"))
        return F.transform(found, place)

    return F.flatten(F.transform(F.flatten(F.transform(held, lambda group: group.rules)), matches))


def detect_licenses(docs: DataFrame) -> DataFrame:
    """Add the licenses that whole texts name.

    * ``n_words``: runs of ASCII letters and digits or other characters;
    * ``n_base``, ``first_word``, ``last_word``, ``base_labels``: all places of the
      base phrases, the smallest and largest start (words from 0) and their labels;
    * ``labels``: base labels and those of the rules; ``license_score``: the
      confidence of the surest detection.

    Labels are distinct, sorted and joined by commas.  A null or empty text has
    no words and no labels ('').  Columns of these names are replaced; others,
    and repeated rows, stay as they are.
    """
    low = docs.withColumn("_low", F.lower(F.coalesce("text", F.lit(""))))
    gate = F.lit(False)
    for keyword in KEYWORDS:
        gate = gate | F.col("_low").contains(keyword)
    phrases = F.lit(False)
    for phrase in BASE_PHRASES.values():
        phrases = phrases | F.col("_joined").contains(f" {phrase} ")
    low = low.withColumn("_words", F.filter(F.split("_low", _BREAK), lambda w: w != ""))
    low = low.withColumns({
        "n_words": F.size("_words").cast("long"),
        # Any characters may stand between the words of a base phrase, so only parts of it can gate it.
        "_joined": F.when(
            gate | (F.col("_low").contains("cc") & F.col("_low").contains("nc")),
            F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))),
    })

    def starts(label: str, phrase: str) -> Column:
        parts = phrase.split()
        here = F.transform("_words", lambda w, i: F.when(
            (w == parts[0]) & (F.slice("_words", i + 1, len(parts)) == F.array(*map(F.lit, parts))),
            F.struct(i.alias("at"), F.lit(label).alias("label"))))
        return F.filter(here, lambda x: x.isNotNull())

    none = F.array().cast("array<struct<at:int,label:string>>")
    low = low.withColumn("_base", F.when(phrases, F.concat(*(starts(k, v) for k, v in BASE_PHRASES.items())))
                         .otherwise(none))
    sorted_hits = F.array_sort(F.when(gate, _detections(F.col("_joined"))))
    state = "struct<reach:int,labels:array<string>,sure:double>"
    low = low.withColumn("_found", F.aggregate(
        sorted_hits, F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"),
                              F.lit(0.0).alias("sure")).cast(state),
        lambda seen, x: F.when(-x.minus_end <= seen.reach, seen).otherwise(F.struct(
            (-x.minus_end).alias("reach"), F.array_union(seen.labels, F.array(x.label)).alias("labels"),
            F.greatest(seen.sure, x.sure).alias("sure")).cast(state))))
    base_labels = F.array_distinct(F.transform("_base", lambda x: x.label))
    found = F.coalesce("_found.labels", F.array().cast("array<string>"))
    return low.withColumns({
        "n_base": F.size("_base").cast("long"),
        "first_word": F.array_min(F.transform("_base", lambda x: x["at"])).cast("long"),
        "last_word": F.array_max(F.transform("_base", lambda x: x["at"])).cast("long"),
        "base_labels": F.array_join(F.array_sort(base_labels), ","),
        "labels": F.array_join(F.array_sort(F.array_union(base_labels, found)), ","),
        "license_score": F.greatest(F.coalesce("_found.sure", F.lit(0.0)),
                                   F.when(F.size("_base") > 0, 0.95).otherwise(0.0)),
    }).drop("_low", "_words", "_joined", "_base", "_found")
