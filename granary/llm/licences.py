"""Licence detection by ordered signature rules, in DataFrame operations only.

A text is reduced to its words in lower case, one blank apart, so rules need not care about
punctuation or line breaks. Each rule has a keyword; its regular expression runs only on texts that
hold the keyword. A detection that lies inside another one of the same or higher priority is
suppressed: the name within a licence tag, or "gpl 2" within "lgpl 2 1", says nothing new.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters, digits and everything beyond ASCII

# Phrases whose places are always counted: (label, phrase).
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# Signatures per licence: label, keyword, how its tag reads, how its name or typical sentence reads, its address.
# Patterns are over lower-case words one blank apart.
SIGNATURES = [
    ("0bsd", "bsd", "0bsd", "(bsd zero clause|zero clause bsd) licen[cs]e", "opensource org licenses 0bsd"),
    ("afl-3.0", "academic", "afl 3 0", "academic free licen[cs]e( version| v)? 3( 0)?", "opensource org licenses afl 3 0"),
    ("agpl-3.0", "affero", "agpl 3 0( only| or later)?", "(gnu )?affero general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?3?", "gnu org licenses agpl( 3 0)?"),
    ("apache-1.1", "apache", "apache 1 1", "apache software licen[cs]e( version)? 1 1", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache 2 0", "apache licen[cs]e( version| v)? 2( 0)?", "apache org licenses license 2 0"),
    ("apsl-2.0", "apple", "apsl 2 0", "apple public source licen[cs]e( version)? 2( 0)?", "opensource apple com apsl"),
    ("artistic-1.0", "artistic", "artistic 1 0( perl)?", "(the )?artistic licen[cs]e( version)? 1( 0)?", "opensource org licenses artistic license 1 0"),
    ("artistic-2.0", "artistic", "artistic 2 0", "(the )?artistic licen[cs]e( version)? 2( 0)?", "perlfoundation org artistic license 2 0"),
    ("blueoak-1.0.0", "blue", "blueoak 1 0 0", "blue oak model licen[cs]e( 1 0 0)?", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "bsd", "bsd 2 clause", "(simplified|2 clause|two clause|freebsd) bsd licen[cs]e", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", "(new|modified|revised|3 clause|three clause) bsd licen[cs]e", "opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", "bsd 4 clause", "(original|4 clause|four clause) bsd licen[cs]e", "directory fsf org wiki license bsd 4clause"),
    ("bsl-1.0", "boost", "bsl 1 0", "boost software licen[cs]e( version| v)?( 1 0)?", "boost org license 1 0( txt)?"),
    ("busl-1.1", "business", "busl 1 1", "business source licen[cs]e( version)?( 1 1)?", "mariadb com bsl11"),
    ("cc0-1.0", "cc0", "cc0 1 0", "cc0( 1 0)? universal( public domain dedication)?", "creativecommons org publicdomain zero 1 0"),
    ("cc-by-3.0", "commons", "cc by 3 0", "creative commons attribution 3 0( unported)?( licen[cs]e)?", "creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "commons", "cc by 4 0", "creative commons attribution 4 0( international)?( licen[cs]e)?", "creativecommons org licenses by 4 0"),
    ("cc-by-nc-4.0", "commons", "cc by nc 4 0", "creative commons attribution non ?commercial 4 0( international)?", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-nd-4.0", "commons", "cc by nc nd 4 0", "creative commons attribution non ?commercial no ?deriv(ative)?s 4 0", "creativecommons org licenses by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "commons", "cc by nc sa 4 0", "creative commons attribution non ?commercial share ?alike 4 0", "creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nd-4.0", "commons", "cc by nd 4 0", "creative commons attribution no ?deriv(ative)?s 4 0", "creativecommons org licenses by nd 4 0"),
    ("cc-by-sa-3.0", "commons", "cc by sa 3 0", "creative commons attribution share ?alike 3 0( unported)?", "creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "commons", "cc by sa 4 0", "creative commons attribution share ?alike 4 0( international)?", "creativecommons org licenses by sa 4 0"),
    ("cddl-1.0", "distribution", "cddl 1 0", "common development and distribution licen[cs]e( version)?( 1 0)?", "opensource org licenses cddl 1( 0)?"),
    ("cecill-2.1", "cecill", "cecill 2 1", "cecill (free software )?licen[cs]e( agreement)?( version)? 2 1", "cecill info licences licence cecill v2 1"),
    ("cpl-1.0", "common", "cpl 1 0", "common public licen[cs]e( version| v)?( 1 0)?", "opensource org licenses cpl1 0"),
    ("ecl-2.0", "educational", "ecl 2 0", "educational community licen[cs]e( version)?( 2 0)?", "opensource org licenses ecl 2 0"),
    ("elastic-2.0", "elastic", "elastic 2 0", "elastic licen[cs]e( version)? 2( 0)?", "elastic co licensing elastic license"),
    ("epl-1.0", "eclipse", "epl 1 0", "eclipse public licen[cs]e( version| v)? ?1( 0)?", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "epl 2 0", "eclipse public licen[cs]e( version| v)? ?2( 0)?", "eclipse org legal epl( v20| 2 0)"),
    ("eupl-1.2", "european", "eupl 1 2", "european union public licen[cs]e( version| v)?( 1 2)?", "joinup ec europa eu collection eupl"),
    ("gfdl-1.3", "documentation", "gfdl 1 3( only| or later)?", "gnu free documentation licen[cs]e( version)?( 1 3)?", "gnu org licenses fdl( 1 3)?"),
    ("gpl-1.0", "public", "gpl 1 0( only| or later)?", "gnu general public licen[cs]e( version| v)? 1", "gnu org licenses old licenses gpl 1 0"),
    ("gpl-2.0", "public", "gpl 2 0( only| or later)?", "gnu general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? 2", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "public", "gpl 3 0( only| or later)?", "gnu general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? 3", "gnu org licenses gpl( 3 0)?"),
    ("hpnd", "historical", "hpnd", "historical permission notice and disclaimer", "opensource org licenses hpnd"),
    ("ipl-1.0", "ibm", "ipl 1 0", "ibm public licen[cs]e( version)?( 1 0)?", "opensource org licenses ipl 1 0"),
    ("isc", "isc", "isc", "isc licen[cs]e", "opensource org licenses isc( license)?"),
    ("lgpl-2.1", "lesser", "lgpl 2 1( only| or later)?", "(gnu )?lesser general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? 2 1", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lesser", "lgpl 3 0( only| or later)?", "(gnu )?lesser general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? 3", "gnu org licenses lgpl( 3 0)?"),
    ("lppl-1.3c", "latex", "lppl 1 3c", "latex project public licen[cs]e( version)?( 1 3c?)?", "latex project org lppl"),
    ("mit", "mit", "mit", "(released|licensed|distributed|available) under the (terms of the )?mit licen[cs]e", "opensource org licenses mit( license)?"),
    ("mit", "permission", "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "mit license org"),
    ("mit-0", "attribution", "mit 0", "mit no attribution( licen[cs]e)?", "github com aws mit 0"),
    ("mpl-1.1", "mozilla", "mpl 1 1", "mozilla public licen[cs]e( version| v)? 1 1", "mozilla org (en us )?mpl 1 1"),
    ("mpl-2.0", "mozilla", "mpl 2 0", "mozilla public licen[cs]e( version| v)? 2( 0)?", "mozilla org (en us )?mpl 2 0"),
    ("ms-pl", "microsoft", "ms pl", "microsoft public licen[cs]e", "opensource org licenses ms pl"),
    ("ms-rl", "reciprocal", "ms rl", "microsoft reciprocal licen[cs]e", "opensource org licenses ms rl"),
    ("mulanpsl-2.0", "mulan", "mulanpsl 2 0", "mulan permissive software licen[cs]e( version| v)? ?2", "license coscl org cn mulanpsl2"),
    ("ncsa", "illinois", "ncsa", "university of illinois ncsa open source licen[cs]e", "opensource org licenses ncsa"),
    ("odbl-1.0", "database", "odbl 1 0", "open (data commons open )?database licen[cs]e( version| v)?( 1 0)?", "opendatacommons org licenses odbl( 1 0)?"),
    ("odc-by-1.0", "attribution", "odc by 1 0", "open data commons attribution licen[cs]e( version| v)?( 1 0)?", "opendatacommons org licenses by( 1 0)?"),
    ("ofl-1.1", "font", "ofl 1 1", "sil open font licen[cs]e( version)?( 1 1)?", "scripts sil org ofl"),
    ("openssl", "openssl", "openssl", "openssl licen[cs]e", "openssl org source license html"),
    ("osl-3.0", "open", "osl 3 0", "open software licen[cs]e( version| v)? 3( 0)?", "opensource org licenses osl 3 0"),
    ("pddl-1.0", "dedication", "pddl 1 0", "public domain dedication and licen[cs]e( version)?( 1 0)?", "opendatacommons org licenses pddl"),
    ("php-3.01", "php", "php 3 01", "php licen[cs]e( version| v)? 3 01", "php net license 3 01( txt)?"),
    ("postgresql", "postgresql", "postgresql", "postgresql licen[cs]e", "opensource org licenses postgresql"),
    ("psf-2.0", "python", "(psf|python) 2 0", "python software foundation licen[cs]e( version)?( 2)?", "python org psf license"),
    ("qpl-1.0", "public", "qpl 1 0", "q public licen[cs]e( version)?( 1 0)?", "opensource org licenses qpl 1 0"),
    ("ruby", "ruby", "ruby", "ruby licen[cs]e", "ruby lang org en about license txt"),
    ("sspl-1.0", "server", "sspl 1 0", "server side public licen[cs]e( version)?( 1)?", "mongodb com licensing server side public license"),
    ("unicode-3.0", "unicode", "unicode (dfs 2016|3 0)", "unicode licen[cs]e( agreement)?( v3)?", "unicode org license( txt)?"),
    ("unlicense", "public", "unlicense", "this is free and unencumbered software released into the public domain", "unlicense org"),
    ("upl-1.0", "universal", "upl 1 0", "universal permissive licen[cs]e( version| v)?( 1 0)?", "opensource org licenses upl"),
    ("vim", "vim", "vim", "vim licen[cs]e", "vimhelp org uganda txt"),
    ("w3c", "w3c", "w3c", "w3c software (notice and )?licen[cs]e", "w3 org consortium legal( 2015)? copyright software"),
    ("wtfpl", "public", "wtfpl", "do what the fuck you want to public licen[cs]e", "wtfpl net"),
    ("x11", "consortium", "x11", "x consortium licen[cs]e", "opensource org licenses x11"),
    ("zlib", "zlib", "zlib", "(zlib|zlib libpng) licen[cs]e", "zlib net zlib license html"),
    ("zpl-2.1", "zope", "zpl 2 1", "zope public licen[cs]e( version| v)?( 2 1)?", "opensource org licenses zpl 2 1"),
]

# Kinds of evidence: (priority, confidence). Priority 2 suppresses all it contains.
TAG, ADDRESS, NAME, PHRASE = (2, 0.99), (1, 0.95), (1, 0.9), (0, 0.8)


def rules() -> list[dict]:
    """Every rule in the order of ``SIGNATURES``: keyword, pattern, label, priority and confidence."""
    made = [(label, phrase.split()[0], phrase, PHRASE, True) for label, phrase in PHRASES]
    for label, keyword, tag, name, address in SIGNATURES:
        made += [(label, "spdx", f"spdx license identifier {tag}", TAG, False), (label, keyword, name, NAME, False),
                 (label, address.split()[0], address, ADDRESS, False)]
    return [{"label": label, "keyword": keyword, "pattern": f"(?<= )({pattern})(?= )", "priority": kind[0],
             "confidence": kind[1], "phrase": phrase} for label, keyword, pattern, kind, phrase in made]


FOLDED = 200  # detections whose kept ones are gathered in one list

RULE_TYPE = "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double,phrase:boolean>>"

# Only texts with one of these are reduced to plain words and searched; every rule needs one of them.
GATE = (r"(?i)licen[cs]|spdx|opensource|permission|public[^a-z0-9]+domain|commons|gnu|historical|mit[^a-z0-9]+(no|0)|wtfpl|mpl|bsl11"
        r"|scripts|eupl|legal|clause|cc0|lppl|vimhelp")


def _places(rule: Column) -> Column:
    """Word intervals of ``plain`` where a rule matches.

    Its matches are marked at both ends and the marks read off, in time linear in the text.
    """
    marked = F.split(F.trim(F.regexp_replace(F.col("plain"), rule["pattern"], F.lit("\x01$1\x02"))), " ")

    def at(marks):
        places = F.transform(marked, lambda word, i: F.when(marks(word), i))
        return F.filter(places, lambda i: i.isNotNull())

    ends = F.arrays_zip(at(lambda w: w.startswith("\x01")).alias("first"), at(lambda w: w.endswith("\x02")).alias("last"))
    return F.transform(ends, lambda place: F.struct(
        place["first"].alias("first"), (-place["last"]).alias("minus_last"), (-rule["priority"]).alias("minus_priority"),
        rule["label"].alias("label"), rule["confidence"].alias("confidence"), rule["phrase"].alias("phrase")))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out only once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _suppressed(found: Column) -> Column:
    """Detections not inside another of the same or higher priority; counted phrases always stay.

    In order of start, widest first, a detection is inside an earlier one exactly when the furthest
    end so far, among those of its priority or above, reaches its own end. Each step copies the list of what is kept, so
    the list starts anew every ``FOLDED`` detections.
    """
    ends = [F.lit(-1).alias("any_end"), F.lit(-1).alias("tag_end")]

    def step(state, d):
        last, tag = -d["minus_last"], d["minus_priority"] == -TAG[0]
        inside = last <= F.when(tag, state["tag_end"]).otherwise(state["any_end"])
        return F.struct(
            F.when(d["phrase"], state["any_end"]).otherwise(F.greatest(state["any_end"], last)).alias("any_end"),
            F.when(tag, F.greatest(state["tag_end"], last)).otherwise(state["tag_end"]).alias("tag_end"),
            F.when(inside & ~d["phrase"], state["kept"]).otherwise(F.concat(state["kept"], F.array(d))).alias("kept"))

    def fold(detections):
        def block(state, number):
            begin = F.struct(state["any_end"].alias("any_end"), state["tag_end"].alias("tag_end"), F.slice(detections, 1, 0).alias("kept"))
            return _named(F.aggregate(F.slice(detections, number * FOLDED + 1, FOLDED), begin, step), lambda s: F.struct(
                s["any_end"].alias("any_end"), s["tag_end"].alias("tag_end"), F.concat(state["kept"], F.array(s["kept"])).alias("kept")))

        blocks = F.sequence(F.lit(0), F.floor(F.size(detections) / FOLDED).cast("int"))
        return F.aggregate(blocks, F.struct(*ends, F.slice(F.array(detections), 1, 0).alias("kept")), block, lambda state: F.flatten(state["kept"]))

    return _named(F.sort_array(found), fold)


def detect_licences(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words`` and ``licences``, the detections in each whole text.

    A detection has its first and last word (from 0), label, confidence, and whether it is a counted
    phrase. A null text has no words and no detections. The rules are one literal in the plan, and
    no step shuffles.
    """
    table = F.from_json(F.lit(json.dumps(rules())), RULE_TYPE)
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    plain = F.translate(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")),
                        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    reduced = documents.withColumn("words", words).withColumns(
        {"n_words": F.size("words").cast("long"), "plain": F.when(F.col("text").rlike(GATE), plain)}).drop("words")
    due = F.filter(table, lambda rule: F.col("plain").contains(rule["keyword"]))
    found = reduced.withColumn("found", F.when(F.col("plain").isNotNull(), F.flatten(F.transform(due, _places))))
    licences = F.transform(_suppressed(F.col("found")), lambda d: F.struct(
        d["first"].cast("long").alias("first_word"), (-d["minus_last"]).cast("long").alias("last_word"), d["label"].alias("label"),
        d["confidence"].alias("confidence"), d["phrase"].alias("phrase")))
    return found.withColumn("licences", F.coalesce(F.when(F.size("found") > 0, licences), F.array().cast(
        "array<struct<first_word:bigint,last_word:bigint,label:string,confidence:double,phrase:boolean>>"))).drop("plain", "found")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the places of the counted phrases, all licence labels and the surest detection."""
    phrases = F.filter("licences", lambda d: d["phrase"])
    starts = F.transform("phrases", lambda d: d["first_word"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    found = detect_licences(read(spark, tables_dir, "documents").select("doc_id", "text")).withColumn("phrases", phrases)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("licences").alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
