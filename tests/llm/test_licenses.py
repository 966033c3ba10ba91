from __future__ import annotations

import random
import re

import pytest

from ringdesk.llm.license_templates import GRANTS, build_standard_templates
from ringdesk.llm.licenses import STRIDE, WINDOW, choose_band_params, scan_licenses
from tests.llm.corpus import assert_extra_columns_preserved, documents, make_random_text


def test_each_template_matches_only_its_own_license_at_every_offset(spark):
    cases = [
        (
            name,
            offset,
            f"{make_random_text(i, offset)}\n# {template.upper()}\n{make_random_text(-i, i % 3 * 7)}",
        )
        for i, (name, template) in enumerate(build_standard_templates())
        for offset in range(STRIDE + 1)
    ]
    docs = documents(spark, enumerate(text for _, _, text in cases))
    for row in scan_licenses(docs).collect():
        name, offset, _ = cases[row.doc_id]
        actual = [
            (match.license, match.first_word, match.containment)
            for match in row.licenses
        ]
        assert actual == [(name, offset, 1.0)], row.text


def test_modified_licenses_match_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    template_words = make_random_text("terms", 62).split()
    template_shingles = set(zip(template_words, template_words[1:], template_words[2:]))
    texts, expected = [], []
    for i in range(120):
        words = template_words[rng.randrange(4) :]
        for position in rng.sample(range(len(words)), i % 7):
            words[position] = "changed"
        containment = len(
            template_shingles & set(zip(words, words[1:], words[2:]))
        ) / len(template_shingles)
        texts.append(
            f"{make_random_text(i, i)} {' '.join(words)} {make_random_text(-i, 30)}"
        )
        expected.append([containment] if containment >= 0.8 else [])
    scanned = scan_licenses(
        documents(spark, enumerate(texts)), [("Own", " ".join(template_words))]
    )
    rows = sorted(scanned.select("doc_id", "licenses.containment").collect())
    assert [row.containment for row in rows] == expected
    assert 20 < expected.count([]) < 100


def test_reports_span_of_each_license_occurrence(spark):
    # Synthetic bundles of notices. Two are modified: one has inserted text and one is reordered.
    grants = {name: re.findall(r"\w+", template) for name, template in GRANTS.items()}
    mit, bsd2, bsd3 = (
        (name, grants[name]) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
    )
    head = grants["MIT"][:25]
    tail = grants["MIT"][25:]
    bundles = [
        [bsd3, bsd2],
        [bsd2, bsd3],
        [mit] * 7,
        [("MIT", [*head, *make_random_text("aside", 40).split(), *tail]), mit],
        [("MIT", [*tail, *head]), mit],
        [*grants.items()] * 2,
    ]
    texts, expected = [], []
    for bundle in bundles:
        for gap in (0, 1, 20, 110, 500):
            words, spans = [], []
            for name, notice in bundle:
                words += make_random_text(len(words), gap).split()
                spans.append((len(words), len(words) + len(notice) - 1, name))
                words += notice
            texts.append(" ".join(words))
            expected.append(spans)
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [[match[:3] for match in row.licenses] for row in rows] == expected


def test_handles_edge_case_documents(spark, salted):
    grant = GRANTS["MIT"].split()
    split_license_text = " ".join([*grant[:25], make_random_text(1, 2000), *grant[25:]])
    multi_license_text = f"Under the MIT License. {make_random_text(2, 60_000)} (c) Ann. All rights\nreserved"
    cases = [
        ((1, None), []),
        ((2, ""), []),
        ((3, "All rights"), []),
        ((4, split_license_text), []),
        ((5, multi_license_text), ["MIT", "LicenseRef-All-Rights-Reserved"]),
        *[((None, "CC BY 4.0, " * 50), ["CC-BY-4.0"] * 50)] * 2,
    ]
    rows = scan_licenses(documents(spark, [row for row, _ in cases])).collect()
    assert len(rows) == len(cases)
    assert {row[:2]: [match.license for match in row.licenses] for row in rows} == dict(
        cases
    )
    assert_extra_columns_preserved(rows)


def test_band_params_meet_target_miss_rate_for_shortest_template(spark):
    rows_per_band, num_bands = choose_band_params(1, 0.8, 1e-5)
    assert rows_per_band == 1 and (1 - 1 / WINDOW) ** num_bands <= 1e-5 < (
        1 - 1 / WINDOW
    ) ** (num_bands - 1)
    assert choose_band_params(200, 0.8, 1e-5)[0] == 2
    with pytest.raises(ValueError, match="three|3"):
        scan_licenses(documents(spark, []), [("Short", "two words")])
