"""Licence notices in texts, found by ordered signature rules.

Every rule is a regular expression over the text's words with a label, a priority and a keyword.
A text that lacks a rule's keyword, or every word of the licence's names, is never matched against it. Where
detections overlap, one that lies within another of higher rank is dropped, so "GNU Lesser General
Public License" is not also reported as the GNU General Public License.

Rules are built from the families below: each name is looked for in a licence identifier, a grant
("licensed under ..."), a notice ("... license") and a version. Full licence texts have rules too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.llm.tables import quoted

#: Licence families: label, words of which each of its names has one, the names as patterns over lower-case words.
FAMILIES = {
    "afl": ("afl academic", "afl|academic free"),
    "agpl": ("agpl agplv3 affero", "(?:gnu )?(?:agpl|agpl ?v3|affero(?: general public)?)"),
    "apache": ("apache asl", "apache|apache software|asl"),
    "apsl": ("apsl apple", "apsl|apple public source"),
    "artistic": ("artistic", "artistic|perl artistic"),
    "beerware": ("beerware beer", "beerware|beer ware"),
    "blueoak": ("blueoak oak", "blueoak|blue oak model"),
    "boost": ("bsl boost", "bsl 1 0|boost|boost software"),
    "bsd": ("bsd", "bsd|[0-9] clause bsd|(?:new|modified|simplified|revised) bsd|bsd [0-9] clause"),
    "busl": ("busl business", "busl|business source"),
    "cc-by": ("cc commons", "(?:cc|creative commons) (?:by|attribution)(?: international| unported)?"),
    "cc-by-nc": ("cc commons", "(?:cc|creative commons) (?:by nc|attribution non ?commercial)"),
    "cc-by-nc-nd": ("cc commons", "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s)"),
    "cc-by-nc-sa": ("cc commons", "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)"),
    "cc-by-nd": ("cc commons", "(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s)"),
    "cc-by-sa": ("cc commons", "(?:cc|creative commons) (?:by sa|attribution share ?alike)"),
    "cc0": ("cc0 zero", "cc0|cc zero|creative commons zero"),
    "cddl": ("cddl distribution", "cddl|common development and distribution"),
    "cecill": ("cecill", "cecill"),
    "cpal": ("cpal attribution", "cpal|common public attribution"),
    "cpl": ("cpl common", "cpl|common public"),
    "ecl": ("ecl educational", "ecl|educational community"),
    "elastic": ("elastic", "elastic"),
    "epl": ("epl eclipse", "epl|eclipse public"),
    "eupl": ("eupl european", "eupl|european union public"),
    "gfdl": ("gfdl documentation", "gfdl|(?:gnu )?free documentation"),
    "gpl": ("gpl gplv2 gplv3 general", "(?:gnu )?(?:gpl|gpl ?v[23]|general public)"),
    "hippocratic": ("hippocratic", "hippocratic"),
    "ipl": ("ipl ibm", "ipl|ibm public"),
    "isc": ("isc", "isc"),
    "lgpl": ("lgpl lgplv2 lgplv3 general", "(?:gnu )?(?:lgpl|lgpl ?v[23]|(?:lesser|library) general public)"),
    "lppl": ("lppl latex", "lppl|latex project public"),
    "mit": ("mit expat x11", "mit|expat|x11"),
    "mpl": ("mpl mozilla", "mpl|mozilla public"),
    "ms-pl": ("ms microsoft", "ms pl|microsoft public"),
    "ms-rl": ("ms microsoft", "ms rl|microsoft reciprocal"),
    "mulan": ("mulan", "mulan psl|mulan permissive software"),
    "ncsa": ("ncsa", "ncsa|university of illinois ncsa open source"),
    "odbl": ("odbl database", "odbl|open (?:data commons open )?database"),
    "odc-by": ("odc commons", "odc by|open data commons attribution"),
    "ofl": ("ofl font", "ofl|(?:sil )?open font"),
    "openssl": ("openssl", "openssl"),
    "osl": ("osl open", "osl|open software"),
    "php": ("php", "php"),
    "postgresql": ("postgresql", "postgresql"),
    "python": ("psf python", "psf|python(?: software foundation)?"),
    "sspl": ("sspl server", "sspl|server side public"),
    "unlicense": ("unlicense", "unlicense|the unlicense"),
    "upl": ("upl universal", "upl|universal permissive"),
    "w3c": ("w3c", "w3c(?: software(?: notice)?)?"),
    "wtfpl": ("wtfpl fuck", "wtfpl|do what the fuck you want to public"),
    "zlib": ("zlib", "zlib|zlib libpng"),
    "zpl": ("zpl zope", "zpl|zope public"),
}

#: How a name may be stated: priority, confidence, keyword, pattern around the name.
FORMS = (
    (40, 1.0, "spdx", "spdx license identifier (?:{name})(?: [0-9]+)*(?: only| or later)?"),
    (30, 0.95, "under", "(?:licen[sc]ed|released|distributed|published|provided|available|covered|shared) under (?:the )?(?:terms of )?(?:the |an? )?(?:{name})(?: licen[sc]e)?(?: version)?(?: [0-9]+)*"),
    (20, 0.8, "licen", "(?:{name}) licen[sc]e version(?: [0-9]+)+"),
    (10, 0.6, "licen", "(?:{name}) (?:public |software )?licen[sc]e"),
    (10, 0.6, "licen", "licen[sc]e (?:is |type |name )?(?:the )?(?:{name})"),
)

#: Sentences that only one licence's text has: label, keyword, pattern.
SENTENCES = (
    ("apache", "compliance", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("boost", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu library general public license"),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("isc", "permission", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("busl", "production", "to make non production use of the licensed work"),
    ("epl", "eclipse", "made available under the terms of the eclipse public license"),
    ("mpl", "contents", "the contents of this file are subject to the mozilla public license"),
    ("proprietary", "confidential", "proprietary and confidential|confidential and proprietary"),
    ("proprietary", "unauthorized", "unauthori[sz]ed (?:copying|use|distribution) of this (?:file|software|document)"),
    ("public-domain", "domain", "public domain (?:dedication|work|mark|software)|(?:dedicated|placed|released) (?:in)?to the public domain"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty"),
)

#: Phrases that count wherever they stand, whatever the rules say.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: What separates words; they hold digits, letters and all characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def rules() -> list[dict]:
    """All rules, the highest rank first: by priority, then in the order of the lists above."""
    made = [
        {"label": label, "priority": priority, "confidence": confidence, "keyword": keyword, "cues": cues.split(), "pattern": form.format(name=name)}
        for label, (cues, name) in FAMILIES.items()
        for priority, confidence, keyword, form in FORMS
    ]
    made += [
        {"label": label, "priority": 50, "confidence": 1.0, "keyword": keyword, "cues": [keyword], "pattern": pattern}
        for label, keyword, pattern in SENTENCES
    ]
    made.sort(key=lambda r: -r["priority"])
    return [r | {"rank": len(made) - i, "pattern": f"(?<= )(?:{r['pattern']})(?= )"} for i, r in enumerate(made)]


def _rule_table(known: list[dict]) -> Column:
    return F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in rule.items()]) for rule in known])


#: Detections of the rules whose keyword the text has, as words from start to before stop.
_DETECTED = r"""
flatten(transform(
    transform(filter(transform(filter(_rules, r -> arrays_overlap(_cues, r.cues) AND contains(_joined, r.keyword)),
            r -> struct(r, regexp_replace(_joined, r.pattern, '\u0001$0\u0002') AS marked)),
        x -> contains(x.marked, '\u0001')), x -> struct(x.r, split(x.marked, ' ') AS m)),
    x -> zip_with(
        filter(sequence(1, size(x.m) - 1), i -> startswith(x.m[i], '\u0001')),
        filter(sequence(1, size(x.m) - 1), i -> endswith(x.m[i], '\u0002')),
        (a, b) -> struct(a - 1 AS start, b AS stop, x.r.rank AS rank, x.r.priority AS priority, x.r.label AS label, x.r.confidence AS confidence))))
"""

#: A detection is dropped if a longer one of no lower priority spans it, or a higher rule found the same.
_KEPT = """
filter(_found, s -> NOT exists(_found, t -> t.start <= s.start AND t.stop >= s.stop AND t.rank <> s.rank
    AND IF(t.stop - t.start > s.stop - s.start, t.priority >= s.priority, t.rank > s.rank)))
"""


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct column ``license_scan``; an input column of that name is replaced.

    It holds ``n_words``; ``places``, where the fixed phrases stand (start, label); ``detections``
    that the rules keep (null if no keyword is there; start, stop, rank, priority, label, confidence); ``labels`` of both, distinct and
    sorted; and ``score``, the highest confidence, where a phrase counts 0.6 and no find 0. Whole
    texts are read; null and empty ones have no words. Repeated rows are scanned alike.
    """
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    known = rules()
    step = docs.withColumns({"_all": F.array_remove(F.split(text, NOT_WORD), ""), "_lower": F.lower(text)})
    worth = F.lit(False)
    for keyword in sorted({r["keyword"] for r in known}):
        worth = worth | F.contains("_lower", F.lit(keyword))
    lowered = F.translate(F.array_join("_all", " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    step = step.withColumn("_joined", F.when(worth, F.concat(F.lit(" "), lowered, F.lit(" "))).otherwise(""))
    words = F.array_remove(F.split("_joined", " "), "")
    step = step.withColumns({"_words": words, "_rules": _rule_table(known), "_n_words": F.size("_all").cast("bigint")}).drop("_all", "_lower")
    cues = sorted({cue for r in known for cue in r["cues"]})
    step = step.withColumn("_cues", F.array_intersect("_words", F.lit(cues)))
    step = step.withColumn("_found", F.expr(f"CASE WHEN _joined <> '' THEN {_DETECTED} END"))
    step = step.withColumn("_kept", F.expr(_KEPT))
    places = [_phrase_places(phrase.split(), label) for phrase, label in PHRASES.items()]
    step = step.withColumn("_places", F.array_sort(F.concat(*places)))
    labels = F.array_sort(F.array_distinct(F.concat("_places.label", F.coalesce("_kept.label", F.array().cast("array<string>")))))
    score = F.greatest(F.coalesce(F.array_max("_kept.confidence"), F.lit(0.0)), F.when(F.size("_places") > 0, 0.6).otherwise(0.0))
    scan = F.struct(
        F.col("_n_words").alias("n_words"),
        F.col("_places").alias("places"),
        F.col("_kept").alias("detections"),
        labels.alias("labels"),
        score.alias("score"),
    )
    return step.withColumn("license_scan", scan).drop("_n_words", "_cues", "_words", "_joined", "_rules", "_found", "_kept", "_places")


def _phrase_places(words: list[str], label: str) -> Column:
    """Every (start, label) at which the phrase's words stand consecutively."""
    same = " AND ".join(f"_words[i + {k}] = '{w}'" if k else f"_words[i] = '{w}'" for k, w in enumerate(words))
    last = f"size(_words) - {len(words)}"
    return F.expr(
        f"""transform(CASE WHEN {last} < 0 THEN cast(array() AS array<int>)
            ELSE filter(sequence(0, {last}), i -> {same}) END, i -> struct(i AS start, '{label}' AS label))"""
    )
