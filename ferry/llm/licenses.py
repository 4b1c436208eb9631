"""License scan with ordered signature rules.

A text is reduced to its words. The keywords of all signatures are looked up in them, and each
signature whose keyword occurs is searched for as a regular expression. Signatures are ordered: a
grant with version counts more than one without, a grant more than a bare name. The opening
sentence of a license counts as a grant. A detection that lies inside one of higher priority, or
inside a longer one of the same, is suppressed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.arrow import named, without

CC_VERSIONS = ("", "1 0", "2 0", "2 5", "3 0", "4 0")
#: Terms that Creative Commons licenses add to attribution: label, short form and long form.
CC_TERMS = (
    ("nc", "nc", "non ?commercial"),
    ("nc-nd", "nc nd", "non ?commercial no ?deriv(ative)?s?( works)?"),
    ("nc-sa", "nc sa", "non ?commercial share ?alike"),
    ("nd", "nd", "no ?deriv(ative)?s?( works)?"),
    ("sa", "sa", "share ?alike"),
)
#: What a name says where the word "license" does not follow it: nothing, as it means something else
#: too; a license after words like "released under" or with a version; or a license anywhere.
NOTHING, GRANTED, ALWAYS = range(3)
#: Label, keyword, name as a pattern over words, versions ("" for none) and what the name says alone,
#: of each license family.
FAMILIES = (
    ("agpl", "affero", "(gnu )?affero general public", ("", "3"), NOTHING),
    ("apache", "apache", "apache( software)?( foundation)?", ("", "1 0", "1 1", "2 0"), ALWAYS),
    ("artistic", "artistic", "artistic", ("", "1 0", "2 0"), NOTHING),
    ("boost", "boost", "boost( software)?", ("", "1 0"), NOTHING),
    ("bsd", "bsd", "bsd( style)?", ("", "2 clause", "3 clause", "4 clause"), ALWAYS),
    ("cc-by", "cc by", "cc by", CC_VERSIONS, ALWAYS),
    ("cc-by", "attribution", "attribution", CC_VERSIONS, GRANTED),
    ("cc-by", "commons attribution", "creative commons attribution", CC_VERSIONS, ALWAYS),
    *((f"cc-by-{label}", f"by {short}", f"(cc|creative commons) by {short}", CC_VERSIONS, ALWAYS) for label, short, _ in CC_TERMS),
    *((f"cc-by-{label}", "attribution", f"(creative commons )?attribution {long}", CC_VERSIONS, ALWAYS) for label, _, long in CC_TERMS),
    ("cc0", "cc0", "cc0", ("", "1 0"), ALWAYS),
    ("cddl", "cddl", "cddl", ("", "1 0", "1 1"), ALWAYS),
    ("epl", "eclipse", "eclipse public", ("", "1 0", "2 0"), NOTHING),
    ("eupl", "european", "european union public", ("", "1 1", "1 2"), NOTHING),
    ("gfdl", "documentation", "(gnu )?free documentation", ("", "1 2", "1 3"), NOTHING),
    ("gpl", "gpl", "(gnu )?gpl", ("", "1", "2", "3"), ALWAYS),
    ("gpl", "general public", "(gnu )?general public", ("", "1", "2", "3"), NOTHING),
    ("isc", "isc", "isc", ("",), NOTHING),
    ("lgpl", "lesser", "(gnu )?lesser general public", ("", "2 1", "3"), NOTHING),
    ("lgpl", "lgpl", "(gnu )?lgpl", ("", "2 1", "3"), ALWAYS),
    ("mit", "mit", "mit( x11)?", ("",), GRANTED),  # also a German word
    ("mpl", "mozilla", "mozilla public", ("", "1 1", "2 0"), NOTHING),
    ("ofl", "font", "(sil )?open font", ("", "1 1"), NOTHING),
    ("openssl", "openssl", "openssl", ("",), NOTHING),
    ("php", "php", "php", ("", "3 0", "3 01"), NOTHING),
    ("psf", "python", "python( software foundation)?", ("", "2"), NOTHING),
    ("public-domain", "public domain", "public domain", ("",), ALWAYS),
    ("unlicense", "unlicense", "(the )?unlicense", ("",), ALWAYS),
    ("wtfpl", "wtfpl", "wtfpl", ("", "2"), ALWAYS),
    ("zlib", "zlib", "zlib( libpng)?", ("",), ALWAYS),
)
#: How a license is referred to: priority of the form, a part of every text it fits, the least that the
#: name must say alone, and the pattern, where {0} is the name and {1} the version.
FORMS = (
    (3, " licen", NOTHING, "(spdx )?licen[sc]e identifier {0}{1}"),
    (3, " licen", NOTHING, "(is |are |be )?licen[sc]ed under (the |a )?(terms of the )?{0}( licen[sc]e)?{1}"),
    (3, " licen", NOTHING, "((released|distributed|published|available|governed|covered) (under|by)|subject to|under) "
                           "(the |a )?(terms of the )?{0} licen[sc]e{1}"),
    (3, " under ", GRANTED, "(is |are |be )?((released|distributed|published|available) )?under (the |a )?(terms of the )?{0}{1}"),
    (3, " by the ", GRANTED, "(governed|covered) by the (terms of the )?{0}{1}"),
    (3, " subject to ", GRANTED, "subject to the (terms of the )?{0}{1}"),
    (2, " licen", NOTHING, "licen[sc]e {0}{1}"),
    (1, " licen", NOTHING, "{0} licen[sc]e{1}"),
    (1, " ", ALWAYS, "{0}{1}"),
)
#: Label, keyword and pattern of sentences that only the text of a license holds.
SENTENCES = (
    ("artistic", "intent of this document", "the intent of this document is to state the conditions under which a package may be copied"),
    ("boost", "person or organization obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms"),
    ("cc0", "with this deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("isc", "without fee is hereby granted", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "verbatim or modified copies", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("zlib", "authors be held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
)
#: Phrases reported wherever they stand, with their labels.
PHRASES = (("cc-by", "cc by", "cc by"), ("gpl", "general public", "general public license"), ("reserved", "rights reserved", "all rights reserved"))
RULE_FIELDS = ("label", "keyword", "part", "pattern", "priority", "phrase")
RULE = "label string, keyword string, part string, pattern string, priority int, phrase boolean"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def signatures() -> list[tuple[str, str, str, str, int, bool]]:
    """(label, keyword, needed part, pattern, priority, whether it is a phrase) of every rule, most specific first.

    A version raises a rule's priority above the same form without one.
    """
    rules = [(label, keyword, " ", f" {phrase}(?= )", 0, True) for label, keyword, phrase in PHRASES]
    rules += [(label, keyword, " ", f" {sentence}(?= )", 6, False) for label, keyword, sentence in SENTENCES]
    for priority, part, least, form in FORMS:
        for label, keyword, name, versions, alone in FAMILIES:
            for version in versions:
                if alone + (alone == GRANTED and version != "") < least:
                    continue
                tail = f"( version| v)? v?{version}( or( any)? later( version)?)?" if version else ""
                labelled = f"{label}-{version.replace(' clause', '-clause').replace(' ', '.')}" if version else label
                rules.append((labelled, keyword, part, f" {form.format(name, tail)}(?= )", 2 * priority + bool(version), False))
    return sorted(((label, f"{keyword} ", *rest) for label, keyword, *rest in rules), key=lambda r: -r[4])


def count_words(part: F.Column) -> F.Column:
    """Words of a part in which a space stands before each."""
    return F.char_length(part) - F.char_length(F.replace(part, F.lit(" "), F.lit("")))


def places(words: F.Column, rule: F.Column) -> F.Column:
    """Where a rule's pattern matches, as structs of label, phrase, priority, start and end in words."""
    between = F.split(words, rule.pattern, F.lit(-1))
    gaps = F.arrays_zip(F.transform(between, count_words).alias("gap"),
                        F.transform(F.regexp_extract_all(words, rule.pattern, F.lit(0)), count_words).alias("held"))
    nothing = F.array().cast("array<struct<label:string,phrase:boolean,priority:int,start:bigint,end:bigint>>")
    begin = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("found"))

    def add(done, x):
        start = done.at + x["gap"]
        hit = F.struct(rule.label.alias("label"), rule.phrase.alias("phrase"), rule.priority.alias("priority"),
                       start.alias("start"), (start + x["held"]).alias("end"))
        return F.when(x["held"].isNull(), done).otherwise(
            F.struct((start + x["held"]).alias("at"), F.concat(done.found, F.array(hit)).alias("found")))

    return F.aggregate(gaps, begin, add, lambda done: done.found)


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``df`` with ``n_words`` and the license ``detections`` in its text.

    Letter case does not count; words are runs of letters, digits and characters outside ASCII. Detections
    have a ``label``, whether a plain ``phrase`` was found, the ``priority``, ``start`` and ``end`` in words, and
    ``kept``: false where another detection suppresses it. Null and empty texts have no words. Columns of
    ``df`` called as a new one are replaced.
    """
    base = without(df, ["n_words", "detections", "words_", "keywords_", "found_"])
    lowered = F.lower(F.coalesce(named(text), F.lit("")))
    words = F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), NOT_WORD, " ")
    signed = signatures()
    keywords = F.array(*[F.lit(k) for k in sorted({r[1] for r in signed})])
    rules = F.from_json(F.lit(json.dumps([dict(zip(RULE_FIELDS, r)) for r in signed])), f"array<struct<{RULE}>>")
    spelled = F.col("words_")
    likely = F.filter(rules, lambda r: F.array_contains("keywords_", r.keyword) & F.contains(spelled, r.part))
    found = F.when(F.size("keywords_") > 0, F.flatten(F.transform(likely, lambda r: places(spelled, r))))

    def suppressed(d):
        return F.exists("found_", lambda e: (e.start <= d.start) & (e.end >= d.end) & (
            (e.priority > d.priority) | ((e.priority == d.priority) & (e.end - e.start > d.end - d.start))))

    kept = F.coalesce(F.transform("found_", lambda d: d.withField("kept", ~suppressed(d))), F.array())
    searched = (base.withColumn("words_", words).withColumn("keywords_", F.filter(keywords, lambda k: F.contains(spelled, k)))
                .withColumn("found_", found))
    # Spark copies an expression into each later one that uses it, but not the result of an explode.
    return searched.select(*[named(c) for c in base.columns], (count_words(spelled) - 1).cast("long").alias("n_words"),
                           F.explode(F.array(kept)).alias("detections"))
