"""Trained and text-scanning operators. All texts, people and numbers are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from closequarters.llm import language_id, license_scan, personal_data, token_counts, toxicity

ODD = [None, "", "   ", "123 !?", "x" * 100_000]


def test_language_model_on_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "ri"], "bb": ["schl", "ung", "ver"], "cc": ["ção", "lhe", "os"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(i, make(lang), lang) for i, lang in enumerate(rng.choices(list(syllables), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 200"))
    got = language_id.identify_languages(docs.where("doc_id >= 200"), model)
    assert got.where("lang_pred <> lang").count() == 0 and got.where("score < 0 or score > 1").count() == 0
    odd = language_id.identify_languages(spark.createDataFrame([(t,) for t in ODD], "text string"), model).collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and odd[4].lang_pred != "und"
    assert language_id.identify_languages(docs, language_id.fit_language_model(docs.limit(0))).count() == 300


def test_toxicity_ignores_which_group_is_mentioned(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text = rng.choices(["the", "cat", "sat", "there", "today", "again", "well"], k=8)
        toxic = i % 3 == 0
        if toxic:
            text.insert(3, "vile" + rng.choice(["on", "er", "ish", "ly"]))
        if rng.random() < (0.6 if toxic else 0.05):  # the labels' bias: mostly toxic texts mention the group
            text.insert(5, "immigrants")
        rows.append((i, " ".join(text), int(toxic)))
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    biased = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), settings=toxicity.Fit(counterfactual=0.0))
    assert abs(model[0].get("immigrants", 0)) < 0.3 * abs(biased[0]["immigrants"])
    texts = ["the cat sat with immigrants today", "a vilestuff cat", *ODD]
    got = [r.score for r in toxicity.score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()]
    assert got[1] > 0.7 and max(got[0], *got[2:]) < 0.5


def test_toxicity_spares_groups_whose_names_begin_like_toxic_words(spark):
    """No labelled text mentions a group; the made-up toxic words begin like one's name."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        text = rng.choices(["the", "cat", "sat", "there", "today", "again", "well"], k=8)
        if i % 3 == 0:
            text[3:3] = ["refug" + "".join(rng.choices("xyzw", k=3)), rng.choice(["vile", "nasty"])]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([("the cat sat with refugees today",), ("a vile cat sat there",)], "text string")

    def scores(counterfactual):
        model = toxicity.fit_toxicity_model(labelled, settings=toxicity.Fit(counterfactual=counterfactual))
        return [r.score for r in toxicity.score_toxicity(texts, model).collect()]

    (neutral, toxic), (accused, _) = scores(1.0), scores(0.0)
    assert neutral < 0.7 <= accused and toxic > neutral, (neutral, toxic, accused)


def test_license_notices(spark):
    texts = [
        "Intro.\nReleased under the MIT License.\nMore text on a license.",
        "Permission is hereby granted, free of charge, to every person obtaining a copy of this software and the associated documentation files "
        '(the "Software"), to deal with the Software without restriction',
        "the license of a public work, version by version",
        *ODD,
    ]
    got = [r.license_found for r in license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert [g and g.license for g in got] == ["MIT", "MIT", *[None] * 6]
    assert texts[0][got[0].start : got[0].end] == "Released under the MIT License" and 0.8 < got[1].coverage < 1


def found_licenses(text):
    known = [license_scan.Template.of(name, t, 0.8) for name, texts in license_scan.TEMPLATES.items() for t in texts]
    return [(name, round(coverage, 2), text[start:end]) for name, coverage, start, end in license_scan.find_licenses(text, known)]


def test_all_notices_of_a_text_are_found(spark):
    mit, apache = "Released under the MIT License", "Licensed under the Apache License, Version 2.0"
    text = f"{mit}. {mit}. Some words on the code. {apache}. " + "More words. " * 50 + f"{mit}."
    assert found_licenses(text) == [("MIT", 1, mit), ("MIT", 1, mit), ("Apache-2.0", 1, apache), ("MIT", 1, mit)]
    row = license_scan.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert [n.license for n in row.licenses] == ["MIT", "MIT", "Apache-2.0", "MIT"]


@pytest.mark.parametrize("text, expected", [
    ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("Licensed under CC BY 4.0, parts licensed under CC BY-NC-ND 3.0", ["CC-BY-4.0", "CC-BY-NC-ND-3.0"]),
    ("Licensed under the GNU General Public License v2. It has 3 parts.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 7. See version 3.", []),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
    ("released under the old license, licensed under law by 4 people", []),
])
def test_similar_licenses_are_told_apart(text, expected):
    assert [name for name, _, _ in found_licenses(text)] == expected


def test_notices_with_repeated_and_missing_words():
    whole = " ".join(license_scan.TEMPLATES["GPL-3.0"][2].split())
    assert found_licenses(f"Intro. {whole}, or later.") == [("GPL-3.0", 1, whole)]
    once = {"program", "free", "redistribute", "modify", "terms", "published"}
    altered = " ".join(w for w in whole.replace("and/or", "and or").split() if w not in once)
    assert found_licenses(altered) == [("GPL-3.0", 0.83, altered)]


def test_alignment_follows_the_longest_chain():
    text, template = "b a x c d e a".split(), "a b c d e".split()
    assert license_scan.align(text, template, 0, 7, 0, 5) == [(0, 1), (3, 2), (4, 3), (5, 4)]


def test_repeated_mentions_share_labels(spark):
    phone = "+1 (205) 555-0143"
    docs = [(i, f"call +1 ({200 + i}) 555-01{i:02d} or mail jo.{i}@example.com, order 73{i:02d}555") for i in range(60)]
    frame = spark.createDataFrame([*docs, (60, f"ring {phone} at noon, or say (205) 555-0143 later"), (61, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(frame, personal_data.fit_field(frame)).orderBy("doc_id").collect()
    last = [(s.kind, found[60].text[s.start : s.end]) for s in found[60].all_spans]
    assert last == [("phone", phone), ("phone", "(205) 555-0143")] and len(found[60].plain_spans) == 1
    assert all(r.all_spans == r.plain_spans for r in found[:60]) and found[61].all_spans == []


def test_plain_patterns():
    kinds = lambda text: [(personal_data.KINDS[k], text[a:b]) for a, b, k in personal_data.plain_spans(text)]
    assert kinds("a@b@c.de x@y 1.2.3.4.5 256.1.1.1, 4111 1111 1111 1111") == [("email", "b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")]
    assert kinds("9" * 50_000 + "a" * 50_000 + "@") == []


def test_token_counts_equal_the_tokenizer(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, _ = token_counts.load(definition)
    texts = ["It's  a test<|endoftext|> of\n\n tokens ", "日本語 ١٢٣ é  x\x85y", "Ünïcode 😀😀 ok", *ODD]
    got = token_counts.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), definition).collect()
    assert [r.n_tokens for r in got] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
