"""Licence matching and inheritance, on repositories that are made up for the tests."""

import random
from collections import Counter
from itertools import product
from math import hypot, log
from pathlib import PurePosixPath

import pytest

from brinelab.llm import license_templates as wording
from brinelab.llm.license_matching import TemplateIndex, extract_terms
from brinelab.llm.licenses import scan_licenses
from tests.llm.samples import collect_ordered_rows, random_words, random_sentence, table

FILES_SCHEMA = "path string, text string"


def comment_out(text, prefix):
    return "".join(f"{prefix} {line}\n" for line in text.split("\n"))


def test_license_is_declared_or_inherited_from_nearest_directory(spark):
    copyright_line = "Copyright (c) 2021 Nobody in Particular. All rights reserved."
    bsd3_text = f"{copyright_line}\n\n{wording.BSD_TERMS}\n\n{wording.BSD_ENDORSEMENT}\n\n{wording.BSD_DISCLAIMER.upper()}"
    lgpl_header = wording.GNU_HEADER.format("Lesser General", "3").replace(
        "This program", "Widget"
    )
    cases = [
        (
            "a/LICENSE",
            f"MIT License\n\n{copyright_line}\n\n{wording.MIT_GRANT}",
            "MIT",
            "own",
            "a/LICENSE",
        ),
        ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
        ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
        (
            "a/main.py",
            "# SPDX-License-Identifier: GPL-2.0-only",
            "GPL-2.0",
            "own",
            "a/main.py",
        ),
        ("./a//deep/er/x.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/vendor/Copying.txt",
            bsd3_text,
            "BSD-3-Clause",
            "own",
            "a/vendor/Copying.txt",
        ),
        ("a/vendor/lib/y.c", "", "BSD-3-Clause", "inherited", "a/vendor/Copying.txt"),
        (
            "a/vendor/closed/LICENSE",
            "No copying. Ask the owner.",
            "unknown",
            "own",
            "a/vendor/closed/LICENSE",
        ),
        (
            "a/vendor/closed/y.c",
            "int y;",
            "unknown",
            "inherited",
            "a/vendor/closed/LICENSE",
        ),
        (
            "a/reserved.c",
            f"// {copyright_line}\n// See the LICENSE file.\nint r;",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        ("a/vendored/z.c", "int license = 3;", "MIT", "inherited", "a/LICENSE"),
        (
            "a/w.c",
            comment_out(f"{copyright_line}\n\n{lgpl_header}", " *") + "int w;",
            "LGPL-3.0",
            "own",
            "a/w.c",
        ),
        (
            "b/v.go",
            "package v\n" + comment_out(bsd3_text, "//") + "var v",
            "BSD-3-Clause",
            "own",
            "b/v.go",
        ),
        (
            "b/license.py",
            comment_out(wording.APACHE_HEADER, "#") + "x = 1",
            "Apache-2.0",
            "own",
            "b/license.py",
        ),
        (
            "b/long.txt",
            f"{random_sentence(1, 100_000)}. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "own",
            "b/long.txt",
        ),
        ("b/closed.txt", copyright_line, wording.PROPRIETARY, "own", "b/closed.txt"),
        (
            "b/other.txt",
            "Licensed under the Frobnicator License. I lost my license.",
            None,
            "none",
            None,
        ),
        (None, "Released under the MIT License.", "MIT", "own", None),
        (None, None, None, "none", None),
        ("", "", None, "none", None),
    ]
    rows = collect_ordered_rows(
        scan_licenses(table(spark, [case[:2] for case in cases], FILES_SCHEMA))
    )
    assert [(row["license"], row["origin"], row["license_path"]) for row in rows] == [
        case[2:] for case in cases
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "free license for all all"),
        ("B", "closed license"),
        ("C", "license for some"),
    ]

    def vectorize(text):
        doc_frequency = Counter(
            term for _, template in templates for term in set(template.split())
        )
        weights = {
            t: (1 + log(n)) * (1 + log(4 / (1 + doc_frequency[t])))
            for t, n in Counter(text.split()).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    text = "free free license for all comers"
    (row,) = collect_ordered_rows(
        scan_licenses(
            table(spark, [("f", text)], FILES_SCHEMA), templates, threshold=0.5
        )
    )
    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    assert (row["license"], row["similarity"]) == ("A", pytest.approx(cosine))


def test_detects_notices_embedded_in_text(spark):
    cases = {
        "This project is licensed under the MIT License.": "MIT",
        "Distributed under the MIT License.": "MIT",
        "Widget and its manual come to you under the ISC licence, without any support.": "ISC",
        comment_out(wording.APACHE_FOUNDATION_HEADER, "#") + "import os": "Apache-2.0",
        "Copy Widget as the GNU Lesser General Public License v3.0 allows.": "LGPL-3.0",
        "Photographs by Nobody, shared under CC BY-NC-SA 4.0 unless noted.": "CC-BY-NC-SA-4.0",
        f"{random_sentence(1, 500)} {wording.GNU_HEADER.format('General', '3')[:-1]} program {random_sentence(2, 500)}": "GPL-3.0",
        "Widget, a tool of ours, is licensed under the Apache License, Version 1.1 for now.": None,
        "All of this work is licensed under the terms of the Frobnicator License.": None,
    }
    rows = collect_ordered_rows(
        scan_licenses(table(spark, [("f", text) for text in cases], FILES_SCHEMA))
    )
    assert [row["license"] for row in rows] == list(cases.values())


def test_full_license_text_overrides_parent_directory_license(spark):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-1.1",
        "MPL-2.0",
    ]
    files = [(f"a/{name}/x.py", "x = 1") for name in names] + [
        ("a/LICENSE", wording.MIT_GRANT)
    ]
    files += [
        (
            f"a/{name}/LICENSE",
            f"{random_sentence(1, 30)}\n{wording.load_license_text(name)[:-300]}",
        )
        for name in names
    ]
    rows = collect_ordered_rows(scan_licenses(table(spark, files, FILES_SCHEMA)))[
        : len(names)
    ]
    assert [(row["license"], row["license_path"]) for row in rows] == [
        (name, f"a/{name}/LICENSE") for name in names
    ]


def test_sliding_window_scores_match_independent_scoring():
    index = TemplateIndex(
        [("A", "free license for all all users"), ("B", "closed license")]
    )
    for seed in range(50):
        terms = random.Random(seed).choices(
            "free license for all users closed odd other".split(), k=30
        )
        window_matches = [
            m
            for start in range(25)
            for m in index.matches(" ".join(terms[start : start + 6]), [0], 0.6)
        ]
        expected = sorted(
            (m.evidence, m.similarity) for m in window_matches if m.is_passage
        )[-1:]
        actual = [
            (m.evidence, m.similarity)
            for m in index.matches(" ".join(terms), [0], 0.6)
            if not m.is_passage
        ]
        assert actual == [pytest.approx(best) for best in expected]


def test_detects_notices_without_keywords_and_ignores_isolated_terms(spark):
    cases = {
        "Creative Commons Attribution-NonCommercial 4.0 International": (
            "CC-BY-NC-4.0",
            "own",
        ),
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": (
            "CC-BY-NC-ND-4.0",
            "own",
        ),
        "Copyright Nobody.\n\nCreative Commons Attribution-ShareAlike 4.0 International": (
            "CC-BY-SA-4.0",
            "own",
        ),
        "Kommst du? Mit. The new. Simplified.": ("ISC", "inherited"),
    }
    files = [("a/LICENSE", wording.ISC_GRANT), *(("a/doc.txt", text) for text in cases)]
    rows = collect_ordered_rows(scan_licenses(table(spark, files, FILES_SCHEMA)))[1:]
    assert [(row["license"], row["origin"]) for row in rows] == list(cases.values())


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_template_pruning_preserves_matches(threshold):
    index = TemplateIndex(wording.TEMPLATES)
    rng = random.Random(0)
    for template in index.templates[::7]:
        text = (
            " ".join(word for word in template.wording.split() if rng.random() < 0.9)
            + f". {random_sentence(1, 5)}"
        )
        pruned = index.matches(
            text, index.reachable(extract_terms(text), threshold), threshold
        )
        assert sorted(pruned) == sorted(
            index.matches(text, range(len(index.templates)), threshold)
        )


def test_mentioned_or_negated_license_does_not_override_license_file(spark):
    cases = {
        "This file is not available under the MIT License": (None, "none"),
        "Not licensed under the MIT License.": (None, "none"),
        f"{random_sentence(1, 3000)}. Our rival uses the MIT License. {random_sentence(2, 3000)}": (
            None,
            "none",
        ),
        "Our rival uses the MIT License for all its widgets.": ("MIT", "mention"),
    }
    files = [
        (f"{directory}/doc.txt", text)
        for directory in ("free", "bound")
        for text in cases
    ]
    files += [
        (
            "bound/x",
            "Widget isn't released under the MIT License but under the ISC License, as you can see.",
        )
    ]
    files += [("bound/LICENSE", wording.load_license_text("GPL-3.0"))]
    actual = [
        (row["license"], row["origin"])
        for row in collect_ordered_rows(
            scan_licenses(table(spark, files, FILES_SCHEMA))
        )
    ]
    assert actual == [
        *cases.values(),
        *[("GPL-3.0", "inherited")] * 4,
        ("ISC", "own"),
        ("GPL-3.0", "own"),
    ]


def test_detection_and_inheritance_match_reference_on_random_repositories(spark):
    rng = random.Random(0)
    # The last two templates have identical text to exercise tie-breaking.
    templates = [
        (name, random_sentence(seed, 14))
        for name, seed in zip("ABCDE", (1, 2, 3, 4, 4))
    ]
    doc_frequency = Counter(
        term for _, template in templates for term in set(template.split())
    )

    def compute_tf_idf(terms):
        return {
            term: (1 + log(n)) * (1 + log(6 / (1 + doc_frequency[term])))
            for term, n in Counter(terms).items()
        }

    def reference_match(text):
        terms, matches = text.split(), []
        windows = [terms[start : start + 14] for start in range(len(terms) - 13)]
        for (name, template), span in product(templates, [terms, *windows]):
            span_vec, template_vec = compute_tf_idf(span), compute_tf_idf(
                template.split()
            )
            evidence = sum(
                weight * template_vec.get(term, 0) for term, weight in span_vec.items()
            ) / hypot(*template_vec.values())
            matches += (
                [(round(evidence, 6), name)]
                if evidence >= 0.8 * hypot(*span_vec.values())
                else []
            )
        return max(matches, default=(0, None))[1]

    def random_text(seed):
        template_words = [
            word for word in rng.choice(templates)[1].split() if rng.random() < 0.75
        ]
        return " ".join(
            [
                *random_words(100 + seed, rng.randint(1, 20)),
                *template_words,
                *random_words(900 + seed, rng.randint(0, 20)),
            ]
        )

    file_names = ["LICENSE", *"tuvwxyz"]
    paths = {
        "/".join([*rng.choices("ab", k=rng.randint(1, 5)), rng.choice(file_names)])
        for _ in range(150)
    }
    files = {path: random_text(i) for i, path in enumerate(sorted(paths))}
    expected = []
    for path in files:
        candidate_paths = (
            f"{directory}/LICENSE" for directory in PurePosixPath(path).parents
        )
        license_path = (
            path
            if reference_match(files[path])
            else next((name for name in candidate_paths if name in files), None)
        )
        expected.append(
            (
                license_path and (reference_match(files[license_path]) or "unknown"),
                license_path,
            )
        )
    rows = collect_ordered_rows(
        scan_licenses(table(spark, files.items(), FILES_SCHEMA), templates)
    )
    assert [(row["license"], row["license_path"]) for row in rows] == expected
    assert {name for name, _ in expected} >= {"A", "B", "C", "E", "unknown"}


def test_handles_empty_table(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).collect() == []
