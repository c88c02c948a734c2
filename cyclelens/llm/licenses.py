"""Licence statements in documents, found by ordered signature rules.

A rule is a regular expression for one licence: either a distinctive sentence of
its text or notice, or its name in one form of statement, such as an identifier
tag or "licensed under the ...". Rules are grouped by keyword,
a piece of text that each of their matches holds, and only those whose keyword
is in the text are tried. Detections overlap a
lot, so they are resolved by priority: one that lies within a detection of a
stronger form, or within a longer one of the same form, is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.license_notices import NOTICES

# Phrases that always count, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_STRENGTH = 0.6

# Licences: label, keyword that every match holds, and how the licence is named there. Texts are matched in
# lower case with every run of punctuation and white space as one space.
LICENCES = (
    ("apache-2.0", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?1 1"),
    ("mit", "mit", r"(?:the )?mit(?: x11| expat)?"),
    ("x11", "x11", r"x11"),
    ("isc", "isc", r"isc"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|(?:4|four) clause bsd|original bsd)"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?2(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?3(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version| v)? ?2 1(?: only| or later)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?: version| v)? ?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?:(?: version| v)? ?3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("mpl-2.0", "mpl", r"mpl(?: version| v)? ?2(?: 0)?"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?1 0"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cddl-1.0", "cddl", r"cddl(?: 1 0)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[cs]e"),
    ("eupl-1.2", "eupl", r"eupl(?: 1 2)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e"),
    ("artistic-2.0", "artistic", r"artistic(?: 2 0)?"),
    ("bsl-1.0", "boost", r"boost software(?: licen[cs]e)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source(?: licen[cs]e)?(?: 1 1)?"),
    ("sspl-1.0", "sspl", r"sspl(?: 1 0)?"),
    ("sspl-1.0", "server side", r"server side public licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2.0", "python", r"python(?: software foundation)?"),
    ("php-3.01", "php", r"php"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: 1 1)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odbl", "database licen", r"open(?: data commons)? database licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-sa", "by sa", r"(?:cc|creative commons) by sa(?: \d 0)?"),
    ("cc-by-nc", "by nc", r"(?:cc|creative commons) by nc(?: \d 0)?"),
    ("cc-by-nd", "by nd", r"(?:cc|creative commons) by nd(?: \d 0)?"),
    ("cc-by-nc-sa", "by nc sa", r"(?:cc|creative commons) by nc sa(?: \d 0)?"),
    ("cc-by-nc-nd", "by nc nd", r"(?:cc|creative commons) by nc nd(?: \d 0)?"),
    ("cc-by", " by", r"(?:cc|creative commons) by(?: \d 0)?"),
    ("cc-by-sa", "attribution share", r"creative commons attribution share ?alike(?: \d 0)?"),
    ("cc-by-nc", "attribution noncommercial", r"creative commons attribution noncommercial(?: \d 0)?"),
    ("cc-by", "commons attribution", r"creative commons attribution(?: \d 0)?"),
    ("public-domain", "public domain", r"public domain"),
)

# Licences whose names also mean a university, a language or a program: outside of "licensed under", they need the
# word "license" behind them.
SHARED_NAMES = frozenset(
    "mit x11 isc bsd artistic-2.0 bsl-1.0 busl-1.1 zlib postgresql python-2.0 php-3.01 openssl".split()
)
# Forms of statement, strongest first: what stands around a licence's name, and how sure it makes the detection.
FORMS = (
    (r"spdx licen[cs]e identifier {name}", 1.0),
    (r"(?:(?:re)?licen[cs]ed under{terms} {name}(?: public)?(?: licen[cs]e)?|{issued} {into}{terms} {name}{ending})", 0.95),
    (r"(?:subject to|see|under){terms} {name} licen[cs]e", 0.9),
    (r"{name} licen[cs]e", 0.8),
)
TERMS = r"(?: the)?(?: terms of(?: the)?)?"
ISSUED = r"(?:released|distributed|redistributed|published|republished|available|dedicated)"


@dataclass(frozen=True)
class Signature:
    label: str
    pattern: re.Pattern[str]
    priority: int  # 0 is the strongest form
    strength: float


def _notices() -> dict[str, list[Signature]]:
    """The rules for licences' own wording, by keyword."""
    rules: dict[str, list[Signature]] = {}
    for label, priority, keyword, wording in NOTICES:
        pattern = re.compile(rf"(?<= )(?:{wording})(?= )")
        rules.setdefault(keyword, []).append(Signature(label, pattern, priority, FORMS[priority][1]))
    return rules


def _signatures() -> dict[str, list[Signature]]:
    """The rules for statements that name a licence, by keyword, one for every licence and form."""
    rules: dict[str, list[Signature]] = {}
    for priority, (form, strength) in enumerate(FORMS):
        for label, keyword, name in LICENCES:
            if label == "artistic-2.0" and priority == 3:
                continue  # "artistic license" alone is a figure of speech
            parts = {
                "name": f"(?:{name})",
                "terms": TERMS,
                "issued": ISSUED,
                "into": "(?:under|in|into|to)" if label == "public-domain" else "under",
                "ending": "(?: public)? licen[cs]e" if label in SHARED_NAMES else "(?: public)?(?: licen[cs]e)?",
            }
            pattern = re.compile(rf"(?<= ){form.format(**parts)}(?= )")
            rules.setdefault(keyword, []).append(Signature(label, pattern, priority, strength))
    return rules


NOTICE_SIGNATURES = _notices()
SIGNATURES = _signatures()
# Every form of statement holds one of these.
STATEMENT_PARTS = ("license", "licence", "released", "distributed", "published", "available", "dedicated")


def resolve(found: list[tuple[int, int, Signature]]) -> list[tuple[int, int, Signature]]:
    """Detections (start, end, rule) that lie within no stronger one and no longer one of equal form."""
    kept: list[tuple[int, int, Signature]] = []
    for priority in sorted({rule.priority for _, _, rule in found}):
        stronger = sorted(kept, key=lambda d: d[0])
        starts, reach = [d[0] for d in stronger], []
        for _, end, _ in stronger:
            reach.append(max(end, reach[-1]) if reach else end)
        furthest, last = -1, None
        for start, end, rule in sorted((d for d in found if d[2].priority == priority), key=lambda d: (d[0], -d[1])):
            at = bisect_right(starts, start)
            if (at and reach[at - 1] >= end) or (furthest >= end and last != (start, end)):
                continue
            furthest, last = max(furthest, end), (start, end)
            kept.append((start, end, rule))
    return kept


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = (text or "").encode("utf-8", "replace").lower().translate(_SEPARATORS).split(b" ")
    words = [w for w in words if w] if b"" in words else words
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        wanted, at = f" {phrase} ".encode(), -1
        word, counted = 0, 0
        while (at := joined.find(wanted, at + 1)) >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            places.append(word)
            base.add(label)
    found: list[tuple[int, int, Signature]] = []
    plain = joined.decode("utf-8", "replace")
    stated = any(part in plain for part in STATEMENT_PARTS)
    for signatures in (NOTICE_SIGNATURES, SIGNATURES) if stated else (NOTICE_SIGNATURES,):
        for keyword, rules in signatures.items():
            if keyword in plain:
                found.extend((m.start(), m.end(), rule) for rule in rules for m in rule.pattern.finditer(plain))
    kept = resolve(found)
    score = max([rule.strength for _, _, rule in kept] + [BASE_STRENGTH] * bool(base) + [0.0])
    labels = base | {rule.label for _, _, rule in kept}
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


# Every ASCII character but a-z and 0-9 separates words.
_SEPARATORS = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256))
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence labels of every row of ``docs(doc_id, text)``.

    ``n_base`` counts the places of the base phrases and ``first_word`` and
    ``last_word`` are the first and last of them, as word numbers from 0 (null
    if there is none). ``labels`` has the base labels and those of the rules,
    ``score`` the strength of the surest detection. A null text counts as
    empty; null doc_ids and repeated rows keep their rows.
    """
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(text) for text in batch.column("text").to_pylist()]
            columns = list(zip(*rows)) if rows else [()] * 7
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan_batches, SCHEMA)
