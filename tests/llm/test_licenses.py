"""Tests for license detection, compared with brute-force template containment per passage."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pytest

from gradeflow.llm import queries
from gradeflow.llm.license_templates import TEMPLATES, Template
from gradeflow.llm.licenses import choose_banding, find_licenses
from tests.llm.support import (
    make_documents_df,
    replace_words,
    read_fixture_rows,
    generate_text,
)
from tests.support import get_fixture_dir, values


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:], strict=False))


TEMPLATE_SHINGLES = [(template, shingles(template.text)) for template in TEMPLATES]


class Passage(NamedTuple):
    template: Template
    share: float
    places: set[int]


def brute_force_passages(text: str | None) -> Iterator[Passage]:
    """Yield matching passages by aligning every template at every candidate offset in the text."""
    positions = defaultdict(list)
    for pos, shingle in enumerate(shingles(text)):
        positions[shingle].append(pos)
    for template, template_shingles in TEMPLATE_SHINGLES:
        hits = [
            (offset, pos)
            for offset, shingle in enumerate(template_shingles)
            for pos in positions[shingle]
        ]
        for start in {
            pos - offset + shift for offset, pos in hits for shift in range(-3, 4)
        }:
            aligned_hits = [
                (offset, pos) for offset, pos in hits if abs(pos - offset - start) <= 3
            ]
            if (containment := len(dict(aligned_hits)) / len(template_shingles)) < 0.8:
                continue
            is_ambiguous = containment < 1 and any(
                {template_shingles[offset] for offset, _ in aligned_hits}
                <= set(other_shingles)
                for other, other_shingles in TEMPLATE_SHINGLES
                if other.family == template.family and other.license != template.license
                if not other.generic
            )
            generic_template = template._replace(license=template.family, generic=True)
            yield Passage(
                generic_template if is_ambiguous else template,
                containment,
                {pos for _, pos in aligned_hits},
            )


def brute_force_matches(text: str | None) -> tuple:
    passages = list(brute_force_passages(text))
    matches = []
    for template, containment, positions in sorted(
        passages, key=lambda passage: passage.share
    ):
        higher_scoring = (
            p
            for p in passages
            if p.template.family == template.family and p.share > containment
        )
        if positions.difference(*(passage.places for passage in higher_scoring)):
            matches.append((template, containment))
    resolved_families = {
        template.family for template, _ in matches if not template.generic
    }
    best_scores = {
        t.license: containment
        for t, containment in matches
        if not (t.generic and t.family in resolved_families)
    }
    return tuple(sorted(best_scores.items()))


def test_detects_every_template_at_any_offset_and_after_small_edits(spark):
    texts = [
        f"{generate_text(n, n % 11)} of the {t.text} and the"
        for n, t in enumerate(TEMPLATES)
    ]
    texts += [
        replace_words(t.text, [9]).upper()
        for t in TEMPLATES
        if len(t.text.split()) > 12
    ]
    texts += [
        generate_text("long", 100_000)
        + " All rights\nreserved. Released under the MIT License"
    ]
    texts += ["the license of all rights is reserved under the law", "MIT", "", None]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0]), (0, texts[1])]
    actual = find_licenses(make_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, tuple(map(tuple, matches))) for doc_id, matches in actual
    ) == Counter((doc_id, brute_force_matches(text)) for doc_id, text in rows)


def test_query_detects_licenses_in_fixture_documents(spark):
    actual = values(
        queries.licenses(spark, get_fixture_dir("sf0.01")), "doc_id", "licenses"
    )
    assert actual == sorted(
        (doc_id, ",".join(name for name, _ in brute_force_matches(text)))
        for doc_id, text in read_fixture_rows(
            "documents", "doc_id", "text", folder="sf0.01"
        )
    )
    assert {"MIT", "GPL-3.0", "CC-BY-NC-4.0"} <= {names for _, names in actual}


def detect_license_names(spark, texts: list[str]) -> list[str]:
    rows = values(find_licenses(make_documents_df(spark, enumerate(texts))))
    return [",".join(match.license for match in matches) for _, matches in rows]


def test_distinguishes_related_licenses_and_reports_all_that_co_occur(spark):
    # Synthetic documents built from license excerpts.
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: ... in the documentation and/or "
        "other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED AS IS"
    ).format
    notice = (
        " you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation, either version 3 of the License"
    ).format
    gpl = (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 ... Use with the GNU Affero General "
        f"Public License ... {notice('General')} ... use the GNU Lesser General Public License."
    )
    endorsement_clause = (
        "Neither the name of Wumpus nor the names of its contributors may be used"
    )
    cases = {
        bsd(""): "BSD-2-Clause",
        bsd(f"3. {endorsement_clause}"): "BSD-3-Clause",
        bsd(
            f"3. All advertising materials mentioning ... 4. {endorsement_clause}"
        ): "BSD-4-Clause",
        bsd("3. Send us a postcard."): "BSD",
        bsd("") + "\n" + bsd(f"- {endorsement_clause}"): "BSD-2-Clause,BSD-3-Clause",
        gpl: "GPL-3.0",
        gpl + notice("Lesser General"): "GPL-3.0,LGPL-3.0",
        gpl
        + notice("General").replace(
            "3 of", "2, or later. See version 2 of"
        ): "GPL-2.0,GPL-3.0",
    }
    assert detect_license_names(spark, list(cases)) == list(cases.values())


def test_passages_are_matched_independently(spark):
    # Synthetic documents built from standard license notices.
    join_with_filler = f" {generate_text('between', 600)} ".join
    gnu = (
        "you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version {} of the License"
    ).format
    creative_commons = "This work is licensed under a Creative Commons {} 4.0 International License.".format
    spdx = "SPDX-License-Identifier: {}".format
    shortened_agpl = gnu("Affero General", 3).replace("Software ", "")
    mit_fragments = [
        "released under the amnesty",
        "under the MIT professor",
        "not the MIT license",
    ]
    cases = {
        join_with_filler([spdx("LGPL-2.1"), shortened_agpl]): "AGPL-3.0,LGPL-2.1",
        join_with_filler(mit_fragments): "",
        creative_commons("Attribution-NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0",
        creative_commons("Attribution-NonCommercial-NoDerivatives"): "CC-BY-NC-ND-4.0",
        spdx("MIT AND GPL-3.0-only"): "GPL-3.0,MIT",
        spdx(
            "(GPL-2.0-or-later WITH Some-exception OR ISC) and MIT"
        ): "GPL-2.0,ISC,MIT",
        spdx("ISC\nor MIT, a college"): "ISC",
        gnu("Lesser General", 2): "LGPL-2.0",
        gnu("General", "X"): "GNU",
    }
    assert detect_license_names(spark, list(cases)) == list(cases.values())


def test_identifies_full_license_texts(spark):
    expected = {
        **{
            name: name
            for name in ("Apache-2.0", "Artistic", "CC0-1.0", "GFDL-1.2", "GFDL-1.3")
        },
        **{
            name: f"{name}.0"
            for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
        },
        "BSD": "All-Rights-Reserved,BSD-3-Clause",
        "LGPL-2.1": "LGPL-2.1",
        "MPL-1.1": "All-Rights-Reserved,MPL-1.1",
        "MPL-2.0": "MPL-2.0",
    }
    files = [Path("/usr/share/common-licenses", name) for name in expected]
    if not all(file.exists() for file in files):
        pytest.skip("this system does not ship the common license texts")
    assert detect_license_names(spark, [file.read_text() for file in files]) == list(
        expected.values()
    )


def test_handles_empty_input_and_rejects_templates_under_three_words(spark):
    assert find_licenses(make_documents_df(spark)).collect() == []
    with pytest.raises(ValueError):
        find_licenses(make_documents_df(spark), [Template("MIT", "MIT", "MIT License")])


@pytest.mark.parametrize("similarity", [0.05, 0.125, 0.36, 0.5])
def test_banding_meets_target_collision_probability(similarity):
    assert choose_banding(similarity, 0.999).collision_probability(similarity) >= 0.999
