"""Licence notices in documents: ordered signature rules behind a keyword filter.

A rule is one wording (an identifier line, a grant, a link, a bare name) of one licence.
Only rules whose keyword stands in the text are tried.  Where detections overlap, one
that lies inside another of the same or a higher priority is suppressed, so that
"GNU General Public License, version 3" does not also count as the licence without a
version.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.spans import matches, places
from feedpulse.llm.words import WORD, word_count

# Phrases whose places are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence label, its name as people write it (a pattern; a blank stands for any white
# space or hyphens), and its identifier in machine-readable notices.
LICENSES = [
    ("apache-1.1", r"apache (?:software )?license,? (?:version |v)?1\.1", r"Apache-1\.1"),
    ("apache-2.0", r"apache (?:software )?license,? (?:version |v)?2(?:\.0)?", r"Apache-2\.0"),
    ("gpl-1.0", r"(?:gnu )?general public license,? (?:version |v)?1(?:\.0)?", r"GPL-1\.0[a-z+-]*"),
    ("gpl-2.0", r"(?:gnu )?general public license,? (?:version |v)?2(?:\.0)?", r"GPL-2\.0[a-z+-]*"),
    ("gpl-3.0", r"(?:gnu )?general public license,? (?:version |v)?3(?:\.0)?", r"GPL-3\.0[a-z+-]*"),
    ("gpl-2.0", r"gpl ?v?2(?:\.0)?", r"GPLv2"),
    ("gpl-3.0", r"gpl ?v?3(?:\.0)?", r"GPLv3"),
    ("lgpl-2.0", r"(?:gnu )?(?:library|lesser) general public license,? (?:version |v)?2(?:\.0)?", r"LGPL-2\.0[a-z+-]*"),
    ("lgpl-2.0", r"(?:gnu )?library general public license", r"LGPLv2"),
    ("lgpl-2.1", r"(?:gnu )?lesser general public license,? (?:version |v)?2\.1", r"LGPL-2\.1[a-z+-]*"),
    ("lgpl-3.0", r"(?:gnu )?lesser general public license,? (?:version |v)?3(?:\.0)?", r"LGPL-3\.0[a-z+-]*"),
    ("lgpl", r"(?:gnu )?lesser general public license", r"LGPL"),
    ("agpl-3.0", r"(?:gnu )?affero general public license(?:,? (?:version |v)?3(?:\.0)?)?", r"AGPL-3\.0[a-z+-]*"),
    ("gfdl", r"(?:gnu )?free documentation license", r"GFDL-1\.[0-9][a-z+-]*"),
    ("mit", r"(?:mit|expat) license", r"MIT"),
    ("mit-0", r"mit no attribution license", r"MIT-0"),
    ("x11", r"x11 license", r"X11"),
    ("bsd-0", r"zero clause bsd license", r"0BSD"),
    ("bsd-2-clause", r"(?:simplified|freebsd|2 clause|two clause) bsd license", r"BSD-2-Clause[A-Za-z-]*"),
    ("bsd-3-clause", r"(?:new|modified|revised|3 clause|three clause) bsd license", r"BSD-3-Clause[A-Za-z-]*"),
    ("bsd-4-clause", r"(?:original|old|4 clause|four clause) bsd license", r"BSD-4-Clause[A-Za-z-]*"),
    ("bsd", r"bsd(?: style)? license", r"BSD"),
    ("isc", r"isc license", r"ISC"),
    ("zlib", r"zlib(?:/libpng)? license", r"Zlib"),
    ("libpng", r"libpng license", r"[Ll]ibpng(?:-2\.0)?"),
    ("boost-1.0", r"boost software license(?:,? (?:version |v)?1\.0)?", r"BSL-1\.0"),
    ("mpl-1.0", r"mozilla public license,? (?:version |v)?1\.0", r"MPL-1\.0"),
    ("mpl-1.1", r"mozilla public license,? (?:version |v)?1\.1", r"MPL-1\.1"),
    ("mpl-2.0", r"mozilla public license,? (?:version |v)?2(?:\.0)?", r"MPL-2\.0[A-Za-z-]*"),
    ("epl-1.0", r"eclipse public license,? (?:version |v)?1(?:\.0)?", r"EPL-1\.0"),
    ("epl-2.0", r"eclipse public license,? (?:version |v)?2(?:\.0)?", r"EPL-2\.0"),
    ("edl-1.0", r"eclipse distribution license", r"EDL-1\.0"),
    ("eupl-1.1", r"european union public licen[cs]e,? (?:version |v\.? ?)?1\.1", r"EUPL-1\.1"),
    ("eupl-1.2", r"european union public licen[cs]e,? (?:version |v\.? ?)?1\.2", r"EUPL-1\.2"),
    ("cddl-1.0", r"common development and distribution license(?:,? (?:version |v)?1\.0)?", r"CDDL-1\.[01]"),
    ("cpl-1.0", r"common public license(?:,? (?:version |v)?1\.0)?", r"CPL-1\.0"),
    ("artistic-1.0", r"artistic license,? (?:version |v)?1(?:\.0)?", r"Artistic-1\.0[A-Za-z0-9-]*"),
    ("artistic-2.0", r"artistic license,? (?:version |v)?2(?:\.0)?", r"Artistic-2\.0"),
    ("psf-2.0", r"python software foundation license", r"(?:PSF|Python)-2\.0[0-9.]*"),
    ("php-3.01", r"php license", r"PHP-3\.[0-9]+"),
    ("ruby", r"ruby license", r"Ruby"),
    ("openssl", r"openssl license", r"OpenSSL"),
    ("postgresql", r"postgresql license", r"PostgreSQL"),
    ("unlicense", r"(?:the )?unlicense", r"Unlicense"),
    ("wtfpl", r"do what the f\S+ you want to public license", r"WTFPL"),
    ("afl-3.0", r"academic free license", r"AFL-[1-3]\.[0-9]"),
    ("osl-3.0", r"open software license", r"OSL-[1-3]\.[0-9]"),
    ("ofl-1.1", r"sil open font license", r"OFL-1\.[01][A-Za-z-]*"),
    ("ms-pl", r"microsoft public license", r"MS-PL"),
    ("ms-rl", r"microsoft reciprocal license", r"MS-RL"),
    ("ncsa", r"university of illinois/?(?:ncsa)? open source license", r"NCSA"),
    ("odbl-1.0", r"open (?:data commons open )?database license", r"ODbL-1\.0"),
    ("odc-by-1.0", r"open data commons attribution license", r"ODC-By-1\.0"),
    ("pddl-1.0", r"public domain dedication (?:and|&) license", r"PDDL-1\.0"),
    ("cecill-2.1", r"cecill(?: [abc])? license", r"CECILL-[0-9A-C.]+"),
    ("sspl-1.0", r"server side public license", r"SSPL-1\.0"),
    ("busl-1.1", r"business source license(?:,? (?:version |v)?1\.1)?", r"BUSL-1\.1"),
    ("elastic-2.0", r"elastic license(?:,? (?:version |v)?2(?:\.0)?)?", r"Elastic-2\.0"),
    ("openrail", r"(?:creativeml )?open ?rail(?: ?[a-z]{1,2})? license", r"OpenRAIL[A-Za-z+-]*"),
    ("ogl-3.0", r"open government licen[cs]e(?:,? (?:version |v)?[1-3](?:\.0)?)?", r"OGL-UK-[1-3]\.0"),
    ("cc0-1.0", r"creative commons zero(?:,? (?:version |v)?1\.0)?", r"CC0-1\.0"),
    ("cc0-1.0", r"cc0(?:,? (?:version |v)?1\.0)?", r"CC0-1\.0"),
]
# Names that are a licence only where something is granted under them; they name products too.
GRANTED = [("apache-2.0", r"apache,? ?(?:version |v)?2(?:\.0)?")]
# The Creative Commons family: every combination of terms, with or without a version.
CC_TERMS = {"by-nc-nd": "non ?commercial no ?deriv(?:ative)?s", "by-nc-sa": "non ?commercial share ?alike",
            "by-nd": "no ?deriv(?:ative)?s", "by-sa": "share ?alike", "by-nc": "non ?commercial", "by": ""}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0", "")

# Licences recognised by a sentence of their text: label, keyword, wording.
CLAUSES = [
    ("mit", "permission is hereby", r"permission is hereby granted, free of charge, to any person obtaining"),
    ("isc", "permission to use", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms, with or without modification"),
    ("zlib", "implied warranty", r"this software is provided 'as-is', without any express or implied warranty"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"),
    ("proprietary", "rights reserved", r"all rights reserved"),
    ("proprietary", "licen", r"(?:proprietary|commercial) licen[sc]e"),
]


@dataclass(frozen=True)
class Rule:
    """One signature.  Of overlapping detections, a higher priority wins."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def _spaced(wording: str) -> str:
    return wording.replace(" ?", r"[\s-]*").replace(" ", r"[\s-]+")


_GRANT = (r"(?:licensed|released|distributed|published|available|provided|covered) "
          r"(?:under|by) (?:the )?(?:terms of (?:the )?)?")
# A name ends before a space or sign, and not within a version number.
_NAME_END = r"(?![\w-]|\.\d)"


def _granted(label: str, name: str, keyword: str) -> Rule:
    return Rule(label, keyword, rf"(?i)\b{_spaced(_GRANT + name)}{_NAME_END}", 3, 0.95)


def _wordings(label: str, name: str, identifier: str, keyword: str) -> list[Rule]:
    return [
        Rule(label, "spdx", rf"(?i:spdx-license-identifier:\s*){identifier}(?![\w.-])", 4, 1.0),
        _granted(label, name, keyword),
        Rule(label, "licen", rf"(?im)^\W*licen[sc]e\W{{1,4}}(?-i:{identifier})\W*$", 2, 0.9),
        Rule(label, keyword, rf"(?i)\b{_spaced(name)}{_NAME_END}", 1, 0.6),
    ]


def _required(pattern: str) -> str:
    """A pattern without its groups and optional characters."""
    while (shorter := re.sub(r"\([^()]*\)\??", " ", pattern)) != pattern:
        pattern = shorter
    return re.sub(r"\S\?| \?", " ", pattern)


def _keyword(name: str) -> str:
    """The first plain word that every match of a name holds, common words last."""
    words = re.findall(r"(?<![\\\w])[a-z][a-z0-9]{2,}(?![\w\[(+*?])", _required(name))
    return next((w for w in words if w not in ("license", "public", "software", "open")),
                "licen")


def _marked(lowered: Column, rules: list[Rule]) -> Column:
    """Whether a text holds a word that some rule needs; without one, no rule can match."""
    short = [r for r in rules if r.keyword.startswith("cc ")]
    words = {"licen"} | {max(r.keyword.split(), key=len) for r in rules
                         if r not in short and "licen" not in _required(r.pattern)}
    marks = [F.contains(lowered, F.lit(w)) for w in sorted(words)]
    return reduce(or_, marks + ([lowered.rlike(r"cc[\s-]+by")] if short else []))


def license_rules() -> list[Rule]:
    """All rules, highest priority first."""
    rules = [rule for label, name, identifier in LICENSES
             for rule in _wordings(label, name, identifier, _keyword(name))]
    for terms, words in CC_TERMS.items():
        for version in CC_VERSIONS:
            number = version.replace(".", r"\.")
            end = rf"(?: international)?,? v?{number}" if version else ""
            label = f"cc-{terms}" + (f"-{version}" if version else "")
            identifier = f"CC-{terms.upper()}" + (f"-{number}" if version else "")
            short, full = f"cc {terms.replace('-', ' ')}", f"creative commons attribution {words}".strip()
            rules += [*_wordings(label, short + end, identifier, short),
                      *_wordings(label, full + end, identifier, "commons attribution"),
                      Rule(label, "creativecommons.org", rf"(?i)creativecommons\.org/licenses/{terms}/{number}",
                           2, 0.9)]
    rules += [_granted(label, name, _keyword(name)) for label, name in GRANTED]
    rules += [Rule(label, keyword, rf"(?i)\b{_spaced(wording)}", 2, 0.8)
              for label, keyword, wording in CLAUSES]
    return sorted(dict.fromkeys(rules), key=lambda rule: -rule.priority)


def _phrase_pattern() -> str:
    """The phrases' words in a row, in either case, with anything but words between them."""
    gap = r"[\x00-/:-@\[-`{-\x7F]+"
    wordings = "|".join(phrase.replace(" ", gap) for phrase in PHRASES)
    return rf"(?i)(?<!{WORD})(?:{wordings})(?!{WORD})"


def _rule_table(rules: list[Rule]) -> Column:
    """The rules as one array; rank 0 is the highest priority."""
    top = max(r.priority for r in rules)
    return F.array(*[F.struct(
        F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
        F.lit(r.pattern).alias("pattern"), F.lit(top - r.priority).alias("rank"),
        F.lit(r.confidence).alias("confidence")) for r in rules])


def _detections(text: Column, rules: Column) -> Column:
    """Every match of every rule; what can contain a match stands before it."""
    matching = F.filter(rules, lambda r: F.regexp_like(text, r["pattern"]))
    return F.array_sort(F.flatten(F.transform(matching, lambda r: F.transform(
        places(matches(text, r["pattern"])),
        lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("minus_end"),
                           r["rank"].alias("rank"), r["label"].alias("label"),
                           r["confidence"].alias("confidence"))))))


def _unsuppressed(detections: Column, ranks: int) -> Column:
    """Detections that lie inside none of the same or a higher priority, in text order.

    ``reach`` holds, for each rank, the furthest end so far.
    """
    kept = "array<struct<label:string,start:bigint,end:bigint,confidence:double>>"

    def step(done: Column, d: Column) -> Column:
        end = -d["minus_end"]
        inside = F.array_max(F.slice(done["reach"], 1, d["rank"] + 1)) >= end
        return F.struct(
            F.transform(done["reach"], lambda x, i: F.when(
                i == d["rank"], F.greatest(x, end)).otherwise(x)).alias("reach"),
            F.when(inside, done["kept"]).otherwise(F.concat(done["kept"], F.array(F.struct(
                d["label"].alias("label"), d["start"].alias("start"), end.alias("end"),
                d["confidence"].alias("confidence"))))).alias("kept"))

    start = F.struct(F.array_repeat(F.lit(-1).cast("bigint"), ranks).alias("reach"),
                     F.array().cast(kept).alias("kept"))
    return F.aggregate(detections, start, step, lambda done: done["kept"])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Licence notices of each document.

    docs: doc_id, text.  One row for each row of docs: doc_id, n_words, phrases (label and
    word positions start, end of every place of ``PHRASES``), licenses (label, start, end in
    characters, confidence of each detection that none suppresses).  A null or empty text
    has no words and no notices.
    """
    rules = license_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules} | {"license"})
    no_keywords = F.array().cast("array<string>")
    text = F.col("text")
    first_words = F.create_map(*[F.lit(x) for phrase, label in PHRASES.items()
                                 for x in (phrase.split()[0], label)])
    has_words = F.array_contains("keywords", "license")
    no_matches = F.array().cast("array<struct<match:string,gap:string>>")
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("lowered", F.lower(text))
        .withColumn("plain", F.when(_marked(F.col("lowered"), rules), F.regexp_replace(
            "lowered", r"[\s-]+", " ")))
        .withColumn("keywords", F.when(F.col("plain").isNotNull(), F.filter(
            F.array(*[F.lit(k) for k in keywords]), lambda k: F.contains("plain", k)))
            .otherwise(no_keywords))
        .withColumn("found", F.when(has_words, matches(text, _phrase_pattern()))
                    .otherwise(no_matches))
        .withColumn("detections", F.when(F.size("keywords") > 0, _detections(text, F.filter(
            _rule_table(rules), lambda r: F.array_contains("keywords", r["keyword"])))))
    )
    phrases = F.zip_with("found", places(F.col("found"), word_count), lambda m, p: F.struct(
        first_words[F.regexp_extract(F.lower(m["match"]), "^[a-z]+", 0)].alias("label"),
        p["start"].alias("start"), p["end"].alias("end")))
    kept = _unsuppressed(F.col("detections"), max(r.priority for r in rules))
    return rows.select(
        "doc_id", word_count(text).alias("n_words"), phrases.alias("phrases"),
        F.coalesce(kept, F.array().cast(
            "array<struct<label:string,start:bigint,end:bigint,confidence:double>>"))
        .alias("licenses"))
