"""Detect licence notices and SPDX identifier tags in documents in a single Aho-Corasick pass.

Phrases are matched word by word, ignoring case and any punctuation or line breaks between words.
A word is a run of digits, letters and non-ASCII characters. Only A to Z are case-folded.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradecredit.llm.arrays import lengths_to_offsets
from tradecredit.llm.batches import Columns, with_computed_columns
from tradecredit.llm.license_expressions import (
    PERMISSIVENESS,
    UNKNOWN,
    LicenseTerms,
    evaluate,
)
from tradecredit.llm.words import TokenizedWords, byte_class, in_byte_class

# Names of the four most common licences, mapped to their families.
CORE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The core notices, plus other licence names and the opening words of standard notices.
NOTICES = CORE_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_SPDX_TAG = "spdx license identifier"
_TAG_SEPARATOR_PATTERN = re.compile(r"[ \t]*:")
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_FINDINGS_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "expressions array<string>, labels array<string>, freedom double"
)


def with_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, default_score: float = 0.5
) -> DataFrame:
    """Add columns describing the licences detected in each text.

    - ``n_words``: the word count.
    - ``notices``: every phrase match, with the zero-based index of its first word.
    - ``expressions``: the lowercased expression after each ``SPDX-License-Identifier:`` tag.
    - ``labels``: the sorted, distinct licence families from notices and expressions.
    - ``freedom``: the permissiveness score, from 0 to 1, of the most restrictive tag, or of the
      most restrictive notice if there are no tags. "All rights reserved" applies only if no other
      licence is found. A text with no findings, such as a null or empty one, gets
      ``default_score``.

    The ``notices`` argument maps lowercase, single-spaced phrases to labels.
    """
    automaton = ahocorasick.Automaton()
    for phrase in {*notices, _SPDX_TAG}:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()

    def scan(texts: pa.Array) -> Columns:
        words = TokenizedWords(texts, _WORD_BYTES, fold_case=True)
        matches = defaultdict(list)
        for text_index, word_index, phrase in _find_phrases(words, automaton):
            matches[text_index].append((word_index, phrase))
        findings = [
            _build_findings(
                words, text_index, sorted(matches[text_index]), notices, default_score
            )
            for text_index in range(len(texts))
        ]
        return {name: [row[name] for row in findings] for name in findings[0]}

    return with_computed_columns(docs, _FINDINGS_SCHEMA, scan, "text")


def _find_phrases(
    words: TokenizedWords, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, str]]:
    """Yield (text index, first word index, phrase) for each match that lies within one text."""
    word_offsets = lengths_to_offsets(words.ends - words.starts)
    delimited = np.insert(
        words.data[in_byte_class(words.data, _WORD_BYTES)], word_offsets, ord(" ")
    )
    space_positions = word_offsets + np.arange(len(word_offsets))
    for end, phrase in automaton.iter(delimited.tobytes().decode("latin-1")):
        last_word = int(np.searchsorted(space_positions, end)) - 1
        first_word = last_word - phrase.count(" ")
        if words.text_of[first_word] == words.text_of[last_word]:
            yield int(words.text_of[first_word]), first_word, phrase


def _build_findings(
    words: TokenizedWords,
    text_index: int,
    matches: list[tuple[int, str]],
    label_by_phrase: Mapping[str, str],
    default_score: float,
) -> dict:
    start, end = words.bounds[text_index : text_index + 2]
    notices = [
        {"word": word_index - start, "phrase": phrase, "label": label_by_phrase[phrase]}
        for word_index, phrase in matches
        if phrase in label_by_phrase
    ]
    tag_indices = [word_index for word_index, phrase in matches if phrase == _SPDX_TAG]
    parsed_tags = (
        list(_parse_spdx_tags(words, text_index, tag_indices)) if tag_indices else []
    )
    notice_labels = {notice["label"] for notice in notices}
    notice_scores = [
        PERMISSIVENESS.get(label, PERMISSIVENESS[UNKNOWN])
        for label in notice_labels - {"proprietary"} or notice_labels
    ]
    return {
        "n_words": end - start,
        "notices": notices,
        "expressions": [expression for expression, _ in parsed_tags],
        "labels": sorted(
            notice_labels.union(*(terms.families for _, terms in parsed_tags))
        ),
        "freedom": min(
            [terms.freedom for _, terms in parsed_tags] or notice_scores,
            default=default_score,
        ),
    }


def _parse_spdx_tags(
    words: TokenizedWords, text_index: int, tag_indices: list[int]
) -> Iterator[tuple[str, LicenseTerms]]:
    """Yield the expression and terms of each SPDX tag, skipping tags not followed by a colon."""
    start, end = words.byte_bounds[text_index : text_index + 2]
    content = words.data[start:end].tobytes().decode("latin-1")
    for word_index in tag_indices:
        if colon := _TAG_SEPARATOR_PATTERN.match(
            content, words.ends[word_index + _SPDX_TAG.count(" ")] - start
        ):
            terms, expression_end = evaluate(content, colon.end())
            yield content[colon.end() : expression_end].strip(), terms
