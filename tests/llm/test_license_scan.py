"""Tests for template automata against regexes, and for built-in licenses on synthetic notices."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dailylake.llm.license_scan import scan_licenses
from dailylake.llm.token_automata import TokenAutomaton
from dailylake.llm.words import Words
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns

# Maps templates over one-letter words to regexes that match the same sequences.
EQUIVALENT_REGEXES = {
    "a a": "aa",
    "a [b [c]] a": "a(bc?)?a",
    "[a] (b|c c) <name:3> b": "a?(b|cc).{1,3}b",
    "c [<gap:2>] (a|[b] c)": "c.{0,2}(a|b?c)",
}
MIT_TEXT = """Copyright (c) 2031 A. Nobody

    # Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    # and associated documentation files (the "Software"), to deal in the Software without
    # restriction, including without limitation the rights to use, copy, modify, merge, publish,
    # distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    # Software is furnished to do so, subject to the following conditions: The above copyright
    # notice and this permission notice shall be included in all copies or substantial portions of
    # the Software."""
LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": (["mit"], 0.9),
    "Licensed under the Apache License, Version 2.0.": (["apache-2.0"], 0.9),
    "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.9),
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
        ["cc-by-nc-sa"],
        0.9,
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        ["gpl", "gpl-3.0"],
        0.9,
    ),
    "Distributed under the terms of the GPLv2": (["gpl-2.0"], 0.9),
    "ALL RIGHTS\nRESERVED": (["reserved"], 0.5),
    f"{generate_text(1, 100_000)} {MIT_TEXT}": (["mit"], 1.0),
    MIT_TEXT.replace("free of charge", "for a fee"): ([], 0.0),
    "Released under the MIT": ([], 0.0),
    "License. éall rights reserved": ([], 0.0),
    "": ([], 0.0),
    None: ([], 0.0),
}


@settings(deadline=None, database=None)
@given(st.lists(st.text("abcd", max_size=14), min_size=1, max_size=4))
def test_automaton_matches_equivalent_regexes(texts):
    expected, offset = {}, 0
    for text in texts:
        for template_id, pattern in enumerate(EQUIVALENT_REGEXES.values()):
            for start in range(len(text)):
                for end in range(start, len(text) + 1):
                    if re.fullmatch(pattern, text[start:end]):
                        expected[offset + start, template_id] = end - start
        offset += len(text)
    matches = TokenAutomaton(list(EQUIVALENT_REGEXES)).matches(
        Words.split(pa.array(map(" ".join, texts)))
    )
    assert matches.T.tolist() == sorted(
        [*key, length] for key, length in expected.items()
    )


@pytest.mark.parametrize("markup", ["a [b", "a b)", "a (b]", "[a]", "<name:2> a", ""])
def test_rejects_invalid_template_markup(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton([markup])


def test_labels_and_scores_license_notices(spark):
    rows = [*enumerate(LICENSE_NOTICE_CASES), (None, "cc by"), (None, "cc by")]
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows).coalesce(1))
    )
    expected = [
        (doc_id, *LICENSE_NOTICE_CASES.get(text, (["cc-by"], 0.5)))
        for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "labels", "score"), expected)
