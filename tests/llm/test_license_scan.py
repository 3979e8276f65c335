"""License notices, on lines made up for the tests."""

from __future__ import annotations

import pytest

from tenantlens.llm import license_scan

NOTICES = license_scan.Notices(license_scan.NOTICES)


@pytest.mark.parametrize(("text", "labels"), [
    ("It is licensed under CC BY 4.0 now", "cc-by"), ("licensed under CC BY-SA", "cc-by"), ("licensed under CC BY the way", "cc-by"),
    ("licensd under CC BY-NC", "cc-by,cc-by-nc"), ("released under the BSD license", ""), ("released under the GPL license", ""),
    ("released under the ISC license", ""), ("relesed under the MIT licence", "mit"), ("GNU Lesser Genral Public Licence", "lgpl"),
    ("Licensed under the APSL license, version 2.0", ""), ("Licensed undr the Apache Licence, Version 2.0", "apache")])
def test_only_the_common_wording_may_have_errors(text, labels):
    assert license_scan.scan(text, NOTICES)[5] == labels


@pytest.mark.parametrize("copies", [("mozilla publc license", "mozilla public license"), ("relesed under the mit license", "released under the mit license")])
def test_copies_side_by_side_are_all_found(copies):
    for text, exact in ((" ".join(copies), [False, True]), (" ".join(reversed(copies)), [True, False])):
        assert [span["similarity"] == 1 for span in license_scan.scan(text, NOTICES)[7]] == exact


@pytest.mark.parametrize(("text", "place"), [("Ünder 合同: licensed under CC BY-NC, ok", (2, 6)), ("mozilla publc license", (0, 2)), ("the mozilla public license", (1, 3))])
def test_spans_number_words_from_zero(text, place):
    assert [(span["first"], span["last"]) for span in license_scan.scan(text, NOTICES)[7]][-1] == place
