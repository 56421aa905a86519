"""License scan: short license notices found in texts despite small edits.

A notice that occurs with at most k edits keeps at least one of k + 1 pieces
unchanged. All pieces of all notices are looked up in one pass over the text;
only around a piece does the ``regex`` library match the whole notice with a
bound on insertions, deletions and substitutions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import split_words


class Notice(NamedTuple):
    """Words that name a license, in lower case, and the edits they may have; words in ``fixed`` may have none."""

    label: str
    phrase: str
    edits: int
    fixed: tuple[str, ...] = ()


#: The license names themselves.
NAMES = (
    Notice("mit", "mit license", 1, ("mit",)),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)

#: Short notices under which texts and programs are published.
NOTICES = (
    *NAMES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("cc-by", "licensed under cc by 4 0", 1),
    Notice("cc-by", "creative commons attribution 4 0 international license", 4),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 1),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", 1),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 7),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("mpl", "mozilla public license", 2),
)

SPAN_TYPE = "array<struct<label:string,phrase:string,first_word:bigint,n_words:bigint,edits:int>>"
RESULT_TYPE = f"struct<n_words:bigint,spans:{SPAN_TYPE}>"

_ARROW_SPAN = pa.struct([
    ("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()),
])


@lru_cache(maxsize=4)
def _compiled(notices: tuple[Notice, ...]) -> tuple[ahocorasick.Automaton, list[regex.Pattern]]:
    pieces: dict[str, list[tuple[int, int]]] = {}
    for n, notice in enumerate(notices):
        cuts = [len(notice.phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(notice.phrase[start:end], []).append((n, start))
    finder = ahocorasick.Automaton()
    for piece, places in pieces.items():
        finder.add_word(piece, (len(piece), places))
    finder.make_automaton()
    patterns = [regex.compile(rf"(?b)(?<= )(?:{regex.escape(x.phrase, literal_spaces=True)}){{e<={x.edits}}}(?= )") for x in notices]
    return finder, patterns


def scan_text(text: str | None, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, list[tuple[str, str, int, int, int]]]:
    """Number of words, and each notice found as (label, phrase, first word, words, edits).

    Words are compared in lower case, whatever stands between them. Of places
    that overlap and belong to the same phrase, the one with fewest edits stays.
    """
    finder, patterns = _compiled(notices)
    words = split_words(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    places = {(n, end + 1 - size - start) for end, (size, found) in finder.iter(line) for n, start in found}
    matches: dict[int, dict[tuple[int, int], int]] = {}
    for n, at in places:
        reach = notices[n].edits + 1
        if found := patterns[n].search(line, max(0, at - reach), at + len(notices[n].phrase) + reach):
            if all(word in found[0].split() for word in notices[n].fixed):
                matches.setdefault(n, {})[found.span()] = sum(found.fuzzy_counts)
    kept = []
    for n, spans in matches.items():
        own: list[tuple[int, int, int]] = []
        for (start, end), edits in sorted(spans.items()):
            if own and start < own[-1][1]:
                if edits < own[-1][2]:
                    own[-1] = (start, end, edits)
            else:
                own.append((start, end, edits))
        kept += [(start, end, edits, n) for start, end, edits in own]
    result, word, seen = [], 0, 1
    for start, end, edits, n in sorted(kept):
        word, seen = word + line.count(" ", seen, start), start
        result.append((notices[n].label, notices[n].phrase, word, line.count(" ", start, end) + 1, edits))
    return len(words), result


def license_spans(text: Column, notices: Iterable[Notice] = NOTICES) -> Column:
    """Struct of ``n_words`` and ``spans``, the notices found in a whole text.

    Null and empty texts have no words and no spans.
    """
    notices = tuple(notices)

    @F.arrow_udf(RESULT_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        counts, spans = [], []
        for value in texts:
            n, found = scan_text(value.as_py(), notices)
            counts.append(n)
            spans.append([dict(zip(_ARROW_SPAN.names, x, strict=True)) for x in found])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(_ARROW_SPAN))], ["n_words", "spans"]
        )

    return scan(text)


def scan_licenses(documents: DataFrame, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """Add ``license_words`` and ``license_spans`` to every document with a ``text``.

    Input columns of these names are replaced; all others, and all rows,
    repeated ones too, stay as they are.
    """
    found = documents.withColumn("license_spans", license_spans(F.col("text"), notices))
    return found.withColumn("license_words", F.col("license_spans.n_words")).withColumn("license_spans", F.col("license_spans.spans"))
