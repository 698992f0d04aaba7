"""License scan with ordered signature rules, in built-in column functions only.

A text is reduced to its words, separated by single spaces. Rules are regular
expressions over them; a rule runs only on texts that hold its keyword and the words
that it needs beside the name. Each rule has a priority: an
identifier tag counts more than a licensing notice, and that more than a mere name.
Licenses are also known by sentences of their own texts, which count as notices; line
breaks and comment marks within them don't matter. A detection is suppressed if another
one of at least its priority covers it.

Defined results: null or word-free text has no detections and score 0; several rules
of the same span and priority leave the first by label; repeated documents are scanned
one by one. Columns named ``n_words`` or ``licenses`` are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.matches import before_each, totals_before

#: Everything but digits, ASCII letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TAG, NOTICE, NAME, PHRASE = 4, 3, 2, 1

#: Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword that is part of every text the names match, and the names as patterns over words.
FAMILIES = (
    ("0bsd", "bsd", "(?:zero clause bsd|0bsd|bsd zero clause)"),
    ("afl-3", "academic free", "academic free license(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl-3", "affero", "(?:gnu )?affero general public license(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("apache-1", "apache", "apache(?: software)? license(?: version)? v?1(?: [01])?"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    ("artistic-2", "artistic license", "(?:perl )?artistic license(?: version)?(?: v?2(?: 0)?)?"),
    ("blueoak-1", "blue oak", "blue oak model license(?: 1 0 0)?"),
    ("bsd-2-clause", "bsd", "(?:(?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause)"),
    ("bsd-3-clause", "bsd", "(?:(?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause)"),
    ("bsd-4-clause", "bsd", "(?:(?:original|old|4 clause|four clause) bsd|bsd (?:4|four) clause)"),
    ("bsl-1", "boost software", "boost software license(?: version)?(?: 1(?: 0)?)?"),
    ("busl-1", "business source", "business source license(?: version)?(?: 1(?: 1)?)?"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?(?! (?:nc|nd|sa))"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1-4] [05])?(?! (?:non|no|share))"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?(?! (?:nd|sa))"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1-4] [05])?(?! (?:no|share))"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cddl-1", "cddl", "cddl(?: 1 [01])?"),
    ("cddl-1", "common development", "common development and distribution license"),
    ("cecill-2", "cecill", "cecill(?: free software license)?(?: (?:agreement )?v?2(?: [01])?)?"),
    ("cpl-1", "common public", "common public license(?: version)?(?: v?1(?: 0)?)?"),
    ("ecl-2", "educational community", "educational community license(?: version)?(?: 2(?: 0)?)?"),
    ("elastic-2", "elastic license", "elastic license(?: version)?(?: v?2(?: 0)?)?"),
    ("epl-1", "eclipse", "eclipse public license(?: version)? v?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license(?: version)? v?2(?: 0)?"),
    ("eupl-1", "european union public", "european union public licen[cs]e(?: version)?(?: v?1(?: [012])?)?"),
    ("gfdl-1", "free documentation", "(?:gnu )?free documentation license(?: version)?(?: 1(?: [123])?)?"),
    ("gpl", "general public", "(?<!affero )(?<!lesser )(?<!library )(?:gnu )?general public license(?!(?: version)? v?[23])"),
    ("gpl-2", "general public", "(?<!affero )(?<!lesser )(?<!library )(?:gnu )?general public license(?: version)? v?2(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?(?:gpl ?(?:version )?v?2(?: 0)?|gplv2)"),
    ("gpl-3", "general public", "(?<!affero )(?<!lesser )(?<!library )(?:gnu )?general public license(?: version)? v?3(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?(?:gpl ?(?:version )?v?3(?: 0)?|gplv3)"),
    ("isc", " isc ", "isc(?: license)?"),
    ("lgpl-2", "general public", "(?:gnu )?(?:lesser|library) general public license(?: version)? v?2(?: [01])?"),
    ("lgpl-2", "lgpl", "(?:gnu )?lgpl ?v?2(?: [01])?"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public license(?: version)? v?3(?: 0)?"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("lppl-1", "latex", "latex project public license(?: version)?(?: 1(?: 3c?)?)?"),
    ("mit", " mit ", "mit(?: x11)?"),
    ("mit", " expat ", "expat(?: x11)?"),
    ("mit-0", " mit ", "mit (?:0|no attribution)"),
    ("mpl-1", "mozilla", "mozilla public license(?: version)? v?1(?: [01])?"),
    ("mpl-2", "mozilla", "mozilla public license(?: version)?(?: v?2(?: 0)?)?(?! v?1)"),
    ("ms-pl", "microsoft public", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license"),
    ("mulan-2", "mulan", "mulan p(?:ermissive )?s(?:oftware )?l(?:icense)?(?: v?2)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl-1", "database license", "open (?:data commons )?(?:open )?database license(?: v?1(?: 0)?)?"),
    ("ofl-1", "open font", "(?:sil )?open font license(?: version)?(?: 1(?: 1)?)?"),
    ("osl-3", "open software", "open software license(?: version)?(?: v?3(?: 0)?)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf-2", "python software", "python software foundation(?: license)?(?: version)?(?: 2)?"),
    ("public-domain", "public domain", "public domain"),
    ("ruby", " ruby ", "ruby"),
    ("sspl-1", "server side", "server side public license(?: version)?(?: v?1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1", "universal permissive", "universal permissive license(?: version)?(?: 1(?: 0)?)?"),
    ("vim", " vim ", "vim"),
    ("w3c", "w3c", "w3c software(?: notice)?(?: and license)?"),
    ("wtfpl", "wtfpl", "wtfpl(?: version 2)?"),
    ("x11", " x11 ", "x11"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl-2", "zope", "zope public license(?: version)?(?: 2(?: [01])?)?"),
)
#: Label, keyword, and a sentence that only this license's own text or its standard header has, as a pattern over words.
TEXTS = (
    ("0bsd", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("agpl-3", "affero general", "gnu affero general public license as published by the free software foundation either version 3"),
    ("agpl-3", "network server", "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("apache-1", "apache software foundation", "this product includes software developed by the apache software foundation"),
    ("apache-2", "each contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce"),
    ("apache-2", "unless required by", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("artistic-1", "the intent of this", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", "this license establishes", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "neither the name", "neither the names? (?:of )?(?:[^ ]+ ){1,12}?(?:nor the names of (?:its|any|other|the) )?(?:[^ ]+ )?contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1", "to any person or organization", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc0-1", "dedicated the work", "dedicated the work to the public domain by waiving all of (?:his or her|their) rights to the work worldwide"),
    ("cc0-1", "the laws of most", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights"),
    ("epl-1", "eclipse public", "made available under the terms of the eclipse public license v1 0 which accompanies this distribution"),
    ("gfdl-1", "functional and useful", "to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("gpl-2", "general public", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2", "the licenses for", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3", "general public", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3", "general public", "gnu general public license is a free copyleft license for software and other kinds of works"),
    ("isc", "permission to use", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("lgpl-2", "general public", "gnu (?:lesser|library) general public license as published by the free software foundation either version 2"),
    ("lgpl-2", "specially designated", "applies to some specially designated (?:free software foundation )?software"),
    ("lgpl-3", "general public", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-3", "general public", "gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software"),
    ("mpl-1", "mozilla", "the contents of this file are subject to the mozilla public license version 1"),
    ("mpl-2", "this source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ncsa", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("ofl-1", "open font", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("postgresql", "permission to use", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("psf-2", "psf is making", "psf is making python available to licensee on an as is basis"),
    ("unlicense", "this is free and", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "everyone is permitted", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
    ("zlib", "in no event will the authors", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "the origin of this", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
)
_GRANTED = "(?:licen[cs]ed|released|distributed|published|available|provided|redistributed?|covered) (?:and provided )?"
#: How a license is named: priority, what stands before the name and what after it. Works are also published by
#: people and companies, so that a name after a mere "by" needs the word license.
FORMS = (
    (TAG, "(?:spdx )?license identifier ", ""),
    (NOTICE, _GRANTED + "(?:under|by(?= (?:the )?terms of )|(?<=covered )by) (?:the )?(?:terms of (?:the )?)?", "(?: licen[cs]e)?"),
    (NOTICE, _GRANTED + "by (?:the )?", " licen[cs]e"),
    (NOTICE, "licen[cs]e ", ""),
    (NAME, "", " licen[cs]e"),
)
#: Names that say enough without the word license beside them.
PLAIN_NAMES = ("license", "licen[cs]e", "cc by", "cc0", "gpl", "commons", "public domain", "unlicense", "wtfpl", "cddl")


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int
    #: Number of the form that the rule follows; none for names and phrases that stand alone.
    form: int | None = None


def rules() -> list[Rule]:
    """All signatures: each phrase, each sentence of a license text, and each license name in each form."""
    out = [Rule(label, phrase, phrase, PHRASE) for phrase, label in PHRASES.items()]
    out += [Rule(label, keyword, sentence, NOTICE) for label, keyword, sentence in TEXTS]
    for label, keyword, name in FAMILIES:
        out += [Rule(label, keyword, f"{before}{name}{after}", priority, form) for form, (priority, before, after) in enumerate(FORMS)]
        if any(word in name for word in PLAIN_NAMES):
            out.append(Rule(label, keyword, name, NAME))
    return out


def _any_rule() -> str:
    """Pattern found in every text that some rule matches: what a form needs, or the keyword of a rule without one."""
    forms = [after.strip() if after and not after.endswith("?") else before for _, before, after in FORMS]
    alone = [r.keyword.lstrip() for r in rules() if r.form is None]
    return f"(?i)(?<= )(?:{'|'.join(dict.fromkeys(forms + alone))})"


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _detections(rule: Column, text: Column) -> Column:
    """Word ranges at which a rule matches."""
    pattern = F.concat(F.lit("(?i)(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.transform(found, _spaces).alias("inner"), F.transform(F.slice(gaps, F.lit(1), F.size(found)), _spaces).alias("before"))
    before = totals_before(F.transform(pairs, lambda p: p["inner"] + p["before"]))
    span = lambda total, p: F.struct(
        (total + p["before"] - 1).alias("start"), (-(total + p["before"] + p["inner"])).alias("minus_end"), (-rule["priority"]).alias("minus_priority"), rule["label"].alias("label")
    )
    return F.zip_with(before, pairs, span)


def _judged(found: Column) -> Column:
    """Marks detections that an earlier one (by start, then length, then priority) of at least their priority covers."""
    # reach[p]: how far detections of priority p or more have reached.
    nowhere = F.array_repeat(F.lit(-1).cast("long"), TAG + 1)
    reach = F.transform(found, lambda d: F.transform(nowhere, lambda none, p: F.when(p <= -d["minus_priority"], -d["minus_end"]).otherwise(none)))
    farther = lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y))
    return F.zip_with(
        found,
        before_each(reach, nowhere, farther),
        lambda d, r: F.struct(
            d["start"].alias("start"), (-d["minus_end"]).alias("end"), (-d["minus_priority"]).alias("priority"),
            d["label"].alias("label"), (F.get(r, -d["minus_priority"]) >= -d["minus_end"]).alias("suppressed"),
        ),
    )


def scan_licenses(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: word range, priority, label and whether it is suppressed."""
    by_keyword: dict[str, list[Column]] = {}
    for r in rules():
        fields = {"label": r.label, "pattern": r.pattern, "priority": r.priority, "form": -1 if r.form is None else r.form}
        by_keyword.setdefault(r.keyword, []).append(F.struct(*[F.lit(value).alias(name) for name, value in fields.items()]))
    table = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*same).alias("rules")) for k, same in by_keyword.items()])
    text, lower = "__words", F.lower("__words")
    inner = F.trim(F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), SEPARATORS, " "))
    out = docs.drop("n_words", "licenses").withColumn(text, F.concat(F.lit(" "), inner, F.lit(" ")))
    # Null checks beside the lambdas keep the planner from moving a column's computation into them, once for each element.
    out = out.withColumn("__lower", F.when(F.rlike(text, F.lit(_any_rule())), lower))
    named = F.flatten(F.transform(F.filter(table, lambda k: F.contains(F.col("__lower"), k["keyword"])), lambda k: k["rules"]))
    out = out.withColumn("__named", F.when(F.col("__lower").isNotNull(), named))
    # What stands before the name, or else after it, is looked for once for all names.
    forms = F.array(*[F.rlike(text, F.lit(f"(?i)(?<= ){before}" if before else f"(?i){after}")) for _, before, after in FORMS])
    out = out.withColumn("__forms", F.when(F.size("__named") > 0, forms))
    active = F.filter("__named", lambda r: (r["form"] < 0) | F.get(F.col("__forms"), r["form"]))
    out = out.withColumn("__rules", F.when(F.col("__forms").isNotNull(), active))
    found = F.array_sort(F.flatten(F.transform("__rules", lambda r: _detections(r, F.col(text)))))
    out = out.withColumn("__found", F.when(F.size("__rules") > 0, found))
    none = F.array().cast("array<struct<start:bigint,end:bigint,priority:int,label:string,suppressed:boolean>>")
    words = F.when(F.length(text) > 2, _spaces(F.col(text)) - 1).otherwise(F.lit(0).cast("long"))
    out = out.withColumns({"n_words": words, "licenses": F.when(F.size("__found") > 0, _judged(F.col("__found"))).otherwise(none)})
    return out.drop(text, "__lower", "__named", "__forms", "__rules", "__found")


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements of every document: places of the fixed phrases, labels and confidence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(docs).withColumn("phrases", F.filter("licenses", lambda d: d["priority"] == PHRASE))
    labels = lambda spans: F.array_sort(F.array_distinct(F.transform(spans, lambda d: d["label"])))
    valid = F.filter("licenses", lambda d: ~d["suppressed"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda d: d["start"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda d: d["start"])).alias("last_word"),
        F.array_join(labels(F.col("phrases")), ",").alias("base_labels"),
        F.array_join(labels(F.concat("phrases", valid)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform(valid, lambda d: d["priority"])) / TAG, F.lit(0.0)).alias("score"),
    )
