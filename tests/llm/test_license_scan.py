"""License scans against a comparison of every block with every notice, on texts made up here."""

from __future__ import annotations

import random
import re

from offerkit.llm.license_scan import scan_licenses

NOTICES = {
    "short": "released under the stone license",
    "long": "you may copy and use this work as long as you keep this notice with every copy that you give away",
}
PHRASES = {"stone license": "stone", "river license": "river"}
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(BETWEEN, lowered) if w]


def made_up_texts() -> list[str | None]:
    pick = random.Random(8)
    texts = [None, "", " -- ", "STONE license", "stone-license Éa stone\nLICENSE", "x" * 100_000]
    filler = ["stone", "river", "über", "the", "copy", "7", "license", "under", "released"]
    for _ in range(150):
        words = pick.choices(filler, k=pick.randint(0, 150))
        notice = list(pick.choice(list(NOTICES.values())).split())
        for _ in range(pick.randint(0, 3)):
            notice[pick.randrange(len(notice))] = pick.choice(filler)
        at = pick.randint(0, len(words))
        texts.append(pick.choice([" ", ", ", "\n"]).join(words[:at] + notice + words[at:]))
    return texts


def test_notices_equal_a_full_comparison(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, label string, row int")
    rows = {r["doc_id"]: r for r in scan_licenses(docs, PHRASES, NOTICES, 0.8).collect()}
    assert len(rows) == len(texts)
    half = max(len(words_of(n)) for n in NOTICES.values())
    found = 0
    for i, text in enumerate(texts):
        words = words_of(text)
        assert rows[i]["n_words"] == len(words)
        places = [(k, PHRASES[p]) for k in range(len(words)) if (p := " ".join(words[k : k + 2])) in PHRASES]
        assert [tuple(p) for p in rows[i]["places"]] == places
        expected = {}
        for label, notice in NOTICES.items():
            own = set(words_of(notice))
            blocks = [set(words[k : k + 2 * half]) for k in range(0, max(len(words), 1), half)]
            share = max(len(own & block) / len(own) for block in blocks)
            if share >= 0.8:
                expected[label] = share
        assert {n["label"]: n["contained"] for n in rows[i]["notices"]} == expected
        found += len(expected)
    assert found > 50


def test_versions_are_told_apart(spark):
    texts = ["Licensed under the GNU General\nPublic License, version 3.", "Licensed under CC BY-NC 4.0.", "a license to copy"]
    rows = scan_licenses(spark.createDataFrame([(t,) for t in texts], "doc_id string"), text_col="doc_id").collect()
    labels = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in rows}
    assert labels == dict(zip(texts, [["gpl-3.0"], ["cc-by-nc-4.0"], []], strict=True))


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "MIT License"), (1, "MIT License"), (1, "MIT License")], "doc_id long, text string")
    assert [len(r["places"]) for r in scan_licenses(docs).collect()] == [1, 1, 1]
    assert scan_licenses(docs.limit(0)).count() == 0
