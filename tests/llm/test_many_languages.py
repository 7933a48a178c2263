"""A document may be written in any number of languages."""

from __future__ import annotations

import random

from roadlens.llm import language


def test_five_languages(spark):
    words = {lang: [a + b + a for a in letters for b in letters] for lang, letters in
             {"l1": "abcd", "l2": "efgh", "l3": "ijkl", "l4": "mnop", "l5": "qrst"}.items()}
    text = lambda lang, seed, size: " ".join(random.Random(seed).choices(words[lang], k=size))
    rows = [(i, text(lang, i, 60), lang) for i in range(20) for lang in words]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = " ".join(text(lang, 99, 60) for lang in words)
    found = language.identify_languages(spark.createDataFrame([(1, mixed), (2, text("l3", 7, 60))], "doc_id long, text string"), model).collect()
    shares = {r.doc_id: {x.lang: x.share for x in r.languages} for r in found}
    assert set(shares[1]) == set(words) and all(abs(share - 0.2) < 0.05 for share in shares[1].values()) and set(shares[2]) == {"l3"}
