import random
import re
import textwrap
from itertools import pairwise

import pytest

from riskloom.llm.license_templates import TEMPLATES
from riskloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    random_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import column, physical_plan


def run_license_scan(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, texts), **options).orderBy("doc_id")
    return [
        [(match["license"], match["dice"]) for match in row]
        for row in column(scanned_df, "licenses")
    ]


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def dice_coefficient(passage_bigrams, template_bigrams):
    version_bigrams = {
        (first, second)
        for first, second in template_bigrams
        if second.isdigit() and re.fullmatch(r"version|\d+", first)
    }
    return (
        2
        * len(passage_bigrams & template_bigrams)
        / (len(passage_bigrams) + len(template_bigrams))
        if version_bigrams <= passage_bigrams
        else 0
    )


def reference_window_matches(text, min_dice):
    text_bigrams = list(pairwise(re.findall(r"[^\W_]+", text.lower())))
    matches = []
    covered_positions = set()
    for name, template in (
        (name, template)
        for name, variants in TEMPLATES.items()
        for template in variants
    ):
        template_bigrams = bigrams(template)
        window_size = len(re.findall(r"[^\W_]+", template)) - 1
        for start in range(max(len(text_bigrams) - window_size, 0) + 1):
            window = set(text_bigrams[start : start + window_size])
            if (
                window & template_bigrams
                and (dice := dice_coefficient(window, template_bigrams)) >= min_dice
            ):
                matches.append((-dice, -window_size, name, start, start + window_size))
    for neg_dice, _, name, start, stop in sorted(matches):
        if covered_positions.isdisjoint(range(start, stop)):
            covered_positions.update(range(start, stop))
            yield name, -neg_dice


def reference_license_scan(text, min_dice):
    templates = [
        (name, bigrams(template))
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    best_scores = {}
    for passage_bigrams in map(bigrams, [text, *text.split("\n\n"), *text.split("\n")]):
        neg_dice, name = min(
            (-dice_coefficient(passage_bigrams, template_bigrams), name)
            for name, template_bigrams in templates
        )
        if -neg_dice >= min_dice:
            best_scores[name] = max(-neg_dice, best_scores.get(name, 0))
    for name, dice in reference_window_matches(text, min_dice):
        best_scores[name] = max(dice, best_scores.get(name, 0))
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force_reference(spark, min_dice):
    rng, texts = random.Random(1), []
    templates = [
        " ".join(template.split())
        for variants in TEMPLATES.values()
        for template in variants
    ]
    for template in templates * 2:
        edited = perturb_text(rng, template, rng.randint(0, template.count(" ") // 5))
        texts.append(
            rng.choice(["\n", "\n\n"]).join(
                [random_text(rng, 9), edited, rng.choice(["", rng.choice(templates)])]
            )
        )
    expected = [reference_license_scan(text, min_dice) for text in texts]
    assert (
        run_license_scan(spark, texts, min_dice=min_dice) == expected
        and sum(map(bool, expected)) > 50
    )


def test_detects_notices_regardless_of_formatting(spark):
    rng = random.Random(2)
    header = "\r\n".join(
        f"# {line}" for line in textwrap.wrap(TEMPLATES["GPL-2.0"][0], 50)
    )
    cases = {
        f"Copyright (c) 2020 A Made-Up Holder\n\n{TEMPLATES['MIT'][0]}": "MIT",
        f"{random_text(rng, 50)}\r\n#\r\n{header}\r\n#\r\n{random_text(rng, 50)}": "GPL-2.0",
        f"{random_text(rng, 100_000)}\nRELEASED under the M"
        + "IT Licence https://example.org/terms": "MIT",
        "Copyright 2021 A Made-Up Holder. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    assert run_license_scan(spark, cases) == [[(name, 1.0)] for name in cases.values()]


def test_detects_licenses_across_paragraphs_and_within_lines(spark):
    rng = random.Random(3)
    paragraphs = re.sub(
        r" (?=[12]\. |THIS SOFTWARE IS)", "\n\n", TEMPLATES["BSD-2-Clause"][0]
    )
    cases = {
        f"{paragraphs}\n\n{random_text(rng, 300)}": ["BSD-2-Clause"],
        f"{random_text(rng, 10)} Released under the MIT License.": ["MIT"],
        f"Copyright 2020 A Made-Up Holder. {' '.join(TEMPLATES['ISC'][0].split())}": [
            "ISC"
        ],
        f"{random_text(rng, 9)} Licensed under CC BY 4.0. Released under the ISC License.": [
            "CC-BY-4.0",
            "ISC",
        ],
    }
    assert run_license_scan(spark, cases) == [
        [(name, 1.0) for name in names] for names in cases.values()
    ]


def test_embedded_template_does_not_match_similar_licenses(spark):
    rng = random.Random(4)
    templates = [
        (name, " ".join(template.split()))
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    texts = [
        f"{random_text(rng, 150)} {template} {random_text(rng, 150)}"
        for _, template in templates
    ]
    assert run_license_scan(spark, texts) == [[(name, 1.0)] for name, _ in templates]


def test_distinguishes_similar_licenses_and_ignores_unknown_versions(spark):
    cases = {
        TEMPLATES["LGPL-3.0"][0].replace("3", "2.1"): ["LGPL-2.1"],
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": [
            "CC-BY-NC-SA-4.0"
        ],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-only */": ["GPL-2.0"],
        "SPDX-License-Identifier: Zlib": [],
        TEMPLATES["GPL-3.0"][0].replace("3", "1"): [],
        "This work is licensed under a Creative Commons Attribution 2.5 International License": [],
    }
    assert [
        [name for name, _ in matches] for matches in run_license_scan(spark, cases)
    ] == list(cases.values())


def test_scans_entire_text_with_many_notices(spark):
    [matches] = run_license_scan(
        spark,
        [
            "All rights reserved.\n" * 30_000
            + "so released under the ISC License, and so on"
        ],
    )
    assert matches == [("ISC", 1.0), ("LicenseRef-All-Rights-Reserved", 1.0)]


def test_detects_multiple_full_licenses_on_one_line(spark):
    rng = random.Random(5)
    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]
    notices = (
        f"{random_text(rng, 12)} {' '.join(TEMPLATES[name][0].split())}"
        for name in names * 50
    )
    assert run_license_scan(spark, [" ".join(notices)]) == [
        [(name, 1.0) for name in names]
    ]


def test_scan_handles_edge_cases(spark):
    assert (
        run_license_scan(
            spark,
            [None, "", "licensed", "We are not licensed to sell under this name."],
        )
        == [[]] * 4
    )
    assert (
        run_license_scan(
            spark,
            ["x y z"] * 2,
            templates={"B": ["x y z"], "A": ["X, y, z"], "C": [""]},
        )
        == [[("A", 1.0)]] * 2
    )
    assert run_license_scan(spark, ["x y"], templates={}) == [[]]
    assert run_license_scan(spark, []) == []


def test_scan_preserves_columns_without_shuffles_or_python_udfs(spark, small_dir):
    df = with_conflicting_columns(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "licenses", "bigrams", "x"
    )
    scanned_df = scan_licenses(df)
    assert scanned_df.columns == df.columns and scanned_df.first().bigrams == "mine"
    assert not re.search("Exchange|Python|Arrow", physical_plan(scanned_df))
