"""Common ways to name a license, on lines made up for the test."""

import re

import pytest

from tillcast.llm import licenses

LINES = {
    "License: MIT": "mit",
    "Licensed under the Apache 2.0 license.": "apache-2",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
    "License: Apache-2.0 AND BSD-3-Clause AND ISC": "apache-2,bsd-3-clause,isc",
    "This package is MIT licensed.": "mit",
    "Publicado bajo la licencia MIT": "mit",
    "GNU General Public License v3": "gpl-3",
    "Universal Permissive License v1.0": "upl-1",
    "Wir kommen mit Apache und Bus": "",
    "A license is needed to drive and mit is a German word": "",
    "": "",
}


def test_common_wordings(spark):
    rows = spark.createDataFrame([(line,) for line in LINES], "text string")
    assert {r.text: r.labels for r in licenses.detect_licenses(rows).collect()} == LINES


@pytest.mark.parametrize("label, name", [(label, name) for label, _, _, name in licenses.LICENSES])
def test_every_rule_has_a_keyword(label, name):
    rules = [rule for rule in licenses.signature_rules() if rule[0] == label]
    assert rules and all(re.sub(r"[| ]", "", rule[4]) for rule in rules)


def test_base_places_match_brute_force(spark):
    texts = ["Under the MIT license, cc-by-nc; under the mit LICENSE!", "cc by cc by nc", "Apache License, Version 2.0", None,
             "x" * 100_000 + " under the mit license"]
    for r in licenses.detect_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for label, phrase in licenses.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
