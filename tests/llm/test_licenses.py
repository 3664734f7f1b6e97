"""Tests for license scanning on the sample corpus and on notices injected into synthetic text."""

import re
import textwrap

import pytest

from genelean.llm import plans
from genelean.llm.license_templates import TEMPLATES
from genelean.llm.licenses import CUE_PATTERN, LicenseScanner, scan_licenses
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.samples import document, edge_case_documents, generate_text, texts_by_id


@pytest.fixture
def scan(docs):
    return lambda texts: sorted(
        scan_licenses(docs(map(document, range(10**6), texts))).collect()
    )


def test_corpus_scan_matches_substring_search(spark, corpus_dir):
    expected = [
        (
            doc_id,
            sorted(
                license_id
                for license_id, variants in TEMPLATES.items()
                if variants[0].lower() in text.lower()
            ),
        )
        for doc_id, text in texts_by_id(spark, corpus_dir).items()
    ]
    assert sum(bool(license_ids) for _, license_ids in expected) > 10
    result = plans.scan_document_licenses(spark, corpus_dir)
    assert_same_rows(result.drop("findings"), expected)
    assert "Exchange" not in physical_plan(result)


def test_distinguishes_similar_templates_inside_code_comments(scan):
    notices = [
        (license_id, template)
        for license_id, variants in TEMPLATES.items()
        for template in variants
    ]
    comments = (
        textwrap.indent(textwrap.fill(text.upper(), 50), " * ") for _, text in notices
    )
    texts = [
        f"{generate_text(n)}\n{comment}\n{generate_text(-n)}"
        for n, comment in enumerate(comments)
    ]
    for (license_id, template), text, row in zip(
        notices, texts, scan(texts), strict=True
    ):
        (finding,) = row.findings
        assert row.licenses == [license_id] and finding.saved_bytes > 0
        matched_text = text[finding.start : finding.end]
        assert re.findall(r"\w+", matched_text) == re.findall(r"\w+", template.upper())


def test_confirmation_depends_on_diff_from_template(scan):
    # These notices are intentionally modified.
    harmless, restricted, other_version, unrelated = scan(
        [
            TEMPLATES["MIT"][1].replace("any person", "any individual"),
            TEMPLATES["MIT"][1].replace("hereby", "not"),
            "Licensed under the Apache License, Version 1.1.",
            "She renewed her driving license and reserved all the seats under the roof.",
        ]
    )
    assert harmless.licenses == ["MIT"]
    (finding,) = harmless.findings
    assert (finding.missing, finding.added) == (["person"], ["individual"])
    assert restricted.licenses == [] and restricted.findings[0].added == ["not"]
    assert other_version.licenses == [] and other_version.findings[0].missing == ["2.0"]
    assert unrelated.findings == []


def test_negated_notice_is_reported_but_not_confirmed(scan):
    texts = [
        "This work is NOT released under the MIT License.",
        "It isn't\nlicensed under CC BY 4.0.",
        "It may no longer be distributed under the ISC License.",
        "Use it or not. Released under the MIT License.",
        "Ready or not\n\nReleased under the MIT License.",
        "A knot released under the MIT License.",
    ]
    rows = scan(texts)
    assert [row.licenses for row in rows] == [[]] * 3 + [["MIT"]] * 3
    negated = [row.findings[0] for row in rows[:3]]
    assert [finding.added for finding in negated] == [
        ["not"],
        ["isn't"],
        ["no", "longer", "be"],
    ]
    assert (
        texts[0][negated[0].start : negated[0].end]
        == "NOT released under the MIT License"
    )


def test_finds_all_notices_in_long_text(scan):
    notices = [
        (license_id, variants[-1]) for license_id, variants in TEMPLATES.items()
    ] * 3
    (row,) = scan(
        [generate_text(1, 50_000) + "\n".join(template for _, template in notices)]
    )
    assert [(f.license, f.confirmed) for f in row.findings] == [
        (license_id, True) for license_id, _ in notices
    ]


def test_finds_short_notice_among_many_cue_words(scan):
    texts = []
    for seed in range(200, 320):
        words = generate_text(seed, 230).split()
        words[10::30] = ["copyright"] * 8
        words.insert(seed % 230, "All rights reserved.")
        texts.append(" ".join(words))
    assert [row.licenses for row in scan(texts)] == [
        ["LicenseRef-All-Rights-Reserved"]
    ] * 120


def test_finds_verbatim_notice_regardless_of_min_saving():
    scanner = LicenseScanner(TEMPLATES, CUE_PATTERN, min_saving=10, min_similarity=0.9)
    findings = scanner.scan(
        f"{generate_text(1)} Released under the MIT License. {generate_text(2)}"
    )
    assert [(finding["license"], finding["confirmed"]) for finding in findings] == [
        ("MIT", True)
    ]


def test_handles_edge_cases_and_empty_input(odd_docs):
    assert_same_rows(
        scan_licenses(odd_docs), [(row[0], [], []) for row in edge_case_documents()]
    )
    assert scan_licenses(odd_docs.limit(0)).collect() == []


def test_rejects_template_without_cue_words(odd_docs):
    with pytest.raises(ValueError, match="Own holds none of the cues"):
        scan_licenses(odd_docs, {"Own": ["Do as you please."]})
