"""Corpus operators on small made-up rows, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import textwrap
from importlib.resources import files

import numpy as np
import pytest

from roadlens.llm import chat, decontaminate, exact_dedup, language, licenses, packing, pii, quality, similar_sets, warc

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa") for b in ("ta", "vi", "do", "pe", "zu", "fa", "bra")]
ODD_TEXTS = [(None, None), (1, None), (2, ""), (3, " \n\t"), (4, "Ünïcode ß ǅ \U0001F600"), (4, "Ünïcode ß ǅ \U0001F600"),
             (5, "word " * 30_000), (6, "x" * 50_000)]


def prose(seed: int, size: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=size)


def frame(spark, rows, schema="doc_id long, text string"):
    """``rows`` with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], f"{schema}, words string, label int")


def test_exact_copies(spark):
    rows = [*ODD_TEXTS, (7, "Same TEXT"), (9, "same text"), (8, "same text"), (10, "É"), (11, "é")]
    got = exact_dedup.copy_groups(frame(spark, rows), keep="largest").collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got if r.doc_id is not None}
    assert [(found[i].keep_id, found[i].group_size, found[i].kept) for i in (7, 8, 9, 10, 11)] == [
        (9, 3, False), (9, 3, False), (9, 3, True), (10, 1, True), (11, 1, True)]
    assert found[1].keep_id == 2 and found[7].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    left = exact_dedup.drop_copies(frame(spark, rows))
    assert {7, 10, 11} <= {r.doc_id for r in left.collect()} and left.columns == ["doc_id", "text", "words", "label"]


def brute_components(rows: list[tuple[int, str]]) -> dict[int, int]:
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_similar_sets_equal_brute_force(spark):
    draw, rows = random.Random(5), []
    for family in range(12):
        base = prose(family, draw.choice([3, 6, 9, 25, 80, 400]))
        for copy in range(6):
            words = base.copy()
            for _ in range(draw.choice([0, 1, 1, 2, 3, len(base) // 40])):
                words[draw.randrange(len(words))] = "changed" + str(draw.randrange(3))
            rows.append((100 * family + copy, " ".join(words)))
    got = {r.doc_id: r.component_id for r in similar_sets.similar_documents(frame(spark, rows)).collect()}
    assert got == brute_components(rows)


def test_similar_sets_odd_rows(spark):
    got = similar_sets.similar_documents(frame(spark, ODD_TEXTS)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 5), (6, 1, 6)]
    assert similar_sets.similar_documents(frame(spark, [])).count() == 0


def test_benchmark_leaks(spark):
    item, swapped = prose(1, 30), prose(1, 30)
    swapped[4] = swapped[17] = "other"
    rows = [*ODD_TEXTS, (20, " ".join(prose(2, 50) + item + prose(3, 50)).upper()), (21, ", ".join(prose(4, 9) + swapped)),
            (22, " ".join(item[12:])), (23, " ".join(prose(5, 300))), (24, " ".join(item[:6]))]
    benchmark = frame(spark, [(1, " ".join(item)), (1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.first_word, r.equal_words) for r in decontaminate.benchmark_overlaps(frame(spark, rows), benchmark).collect()}
    assert got == {20: (1, 50, 30), 21: (1, 9, 28), 22: (1, -12, 18)}
    clean = decontaminate.drop_contaminated(frame(spark, rows), benchmark)
    assert clean.count() == len(rows) - 3


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, " ".join(prose(i, 200 * i))) for i in range(10, 20)] + [(30, None), (31, "ça <|endoftext|> don't ß"), (32, "e\u0301 ΟΔΟΣ 12")]
    pieces = packing.pack_documents(frame(spark, rows), path, capacity=256, block_tokens=4000).collect()
    ids: dict[int, bytes] = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(ids.get(piece.doc_id, b"")) // 4 and len(piece.token_bytes) == 4 * piece.length
        ids[piece.doc_id] = ids.get(piece.doc_id, b"") + bytes(piece.token_bytes)
    for doc_id, text in rows:
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    filled: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert all(size & (size - 1) == 0 and size <= 256 for size in filled.values())


def test_language_mixtures(spark):
    north, south = WORDS[:20], [w[::-1] + "q" for w in WORDS[20:]]
    text = lambda words, seed, size: " ".join(random.Random(seed).choices(words, k=size))
    rows = [(i, text((north, south)[i % 2], i, 40), ("no", "so")[i % 2]) for i in range(60)]
    model = language.learn_languages(frame(spark, [*rows, (99, None, "no"), (98, "x", None)], "doc_id long, text string, lang string"))
    unseen = [(200, text(north, 900, 50)), (201, text(south, 901, 50)), (202, text(north, 902, 70) + " " + text(south, 903, 30)), (203, "12 !?"), *ODD_TEXTS[:4]]
    found = {r.doc_id: r for r in language.identify_languages(frame(spark, unseen), model).collect()}
    assert [found[i].lang_pred for i in (200, 201, 202, 203, 1, 2, 3)] == ["no", "so", "no", "und", "und", "und", "und"]
    assert [s.lang for s in found[202].languages] == ["no", "so"] and abs(found[202].score - 0.7) < 0.1
    assert {r.doc_id for r in language.keep_identified(frame(spark, unseen), model).collect()} == {200, 201, 202}


def test_quality_on_held_out_documents(spark):
    good = lambda seed: " ".join(prose(seed, 90)) + "."
    bad = lambda seed: " ".join(w.upper() + "!!" for w in prose(seed, 90))
    rows = [(i, (bad, good)[i % 2](i), i % 2) for i in range(200)]
    scorer = quality.learn_quality(frame(spark, [*rows, (999, good(1), None)], "doc_id long, text string, quality int"))
    unseen = [(i, (bad, good)[i % 2](5000 + i)) for i in range(40)]
    scores = {r.doc_id: r.score for r in quality.score_quality(frame(spark, [*unseen, (50, None), (51, "")]), scorer).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(40)) and scores[50] == scores[51]
    assert all(0 <= s <= 1 for s in scores.values())


# Addresses and numbers in this test are made up.
BASE_PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"}


def test_personal_data_patterns_and_field(spark):
    text = "a.b@c.example.org@d.example x%y@z.example, 10.0.0.255 1.2.3.256, 4539 1488 0343 6467 +1 (202) 555-0101 and @none.example"
    spans = pii.pattern_spans(text)
    assert [s[::2] for s in spans if s[1] == 0] == [m.span() for m in re.finditer(BASE_PATTERNS["email"], text)]
    assert [text[a:b] for a, k, b in spans if k] == ["10.0.0.255", "4539 1488 0343 6467", "+1 (202) 555-0101"]
    train = [f"call +1 (202) 555-01{i:02} or pay 4539148803436467 then write u{i}@mail.example.com" for i in range(60)]
    field = pii.SkipChainField(train)
    joined = "call +1 (202) 555-0144 4539148803436467"
    assert all(kind != 3 for _, kind, _ in pii.pattern_spans(joined))
    assert (5, 3, 22) in field.added_spans([joined], [pii.pattern_spans(joined)])[0]
    got = pii.find_personal_data(frame(spark, [*ODD_TEXTS, (7, text)]), field).collect()
    assert [len(r.spans) > 0 for r in got] == [False] * 8 + [True]


def test_licenses(spark):
    mit = "The MIT License\n\n" + licenses.KNOWN_TEXTS[0][1].replace(". ", ".\n").replace("sublicense", "sub-licence")
    rows = [(10, licenses.KNOWN_TEXTS[0][1].upper()), (11, f"Copyright (c) someone\n{mit}"), (12, "code\nreleased under the MIT licence\nmore"),
            (13, "all about the mit license"), *ODD_TEXTS]
    known = spark.createDataFrame([*licenses.KNOWN_TEXTS, ("none", "...")], "license_id string, text string")
    got = {(r.doc_id, r.license_id, r.scope) for r in licenses.find_licenses(frame(spark, rows), known).collect()}
    assert got == {(10, "MIT", "document"), (11, "MIT", "paragraph"), (12, "MIT", "line")}


def test_full_licenses_inside_documents(spark):
    texts = {name: files("roadlens.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "GPL-3", "MPL-2.0")}
    mit = licenses.KNOWN_TEXTS[0][1].replace("conditions:\n", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    bsd = next(text for name, text in licenses.KNOWN_TEXTS if name == "BSD-3-Clause").split(licenses.ANY)
    bsd = "".join(map("".join, zip(bsd, ["\n\n1. ", "\n2. ", "\n3. ", "Some Lab nor the names of its contributors", "\nTHE HOLDERS", "THE LAB", ""])))
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# More.")
    apache = ('/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance with the License.\n'
              " * You may obtain a copy of the License at\n *\n *     https://www.apache.org/licenses/LICENSE-2.0\n *\n * Unless\n */")
    parts = [mit, bsd, gpl, apache, *texts.values(), textwrap.fill(licenses.KNOWN_TEXTS[0][1], 30)]
    rows = [(i, f"A readme.\n\n{part}\n\nThe end.") for i, part in enumerate(parts)]
    known = spark.createDataFrame([*licenses.KNOWN_TEXTS, *licenses.full_texts()], "license_id string, text string")
    got = {(r.doc_id, r.license_id) for r in licenses.find_licenses(frame(spark, rows), known).collect()}
    assert got == set(enumerate(["MIT", "BSD-3-Clause", "GPL-3.0-or-later", "Apache-2.0", "Apache-2.0", "GPL-3.0-only", "MPL-2.0", "MIT"]))


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(3, "http://a.example/\r\nX: y", "<p>é</p>" * 40), (1, None, "<p>é</p>" * 40), (2, "http://b.example", None), (5, "u", "tiny"), (4, "u", "tiny"),
             (6, "v", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9)]
    path = str(tmp_path / "archive")
    warc.write_archives(frame(spark, pages, "page_id long, url string, html string"), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == 6 and all(r.gap_reason is None for r in found.values())
    assert found["<urn:page:3>"].record_type == "revisit" and found["<urn:page:3>"].refers_to == "<urn:page:1>"
    assert bytes(found["<urn:page:1>"].payload).decode() == pages[0][2] and bytes(found["<urn:page:6>"].payload).decode() == pages[5][2]

    # records made up for the test, then damaged on purpose
    def record(i: int) -> bytes:
        body = f"payload {i}".encode() * 20
        return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}"
                f"\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"

    plain = b"".join(map(record, range(5)))
    at = plain.index(b"payload 2") + 3
    rows = list(warc.salvage(plain[:at] + b"#" + plain[at + 1:]))
    assert [r[3] for r in rows] == ["<0>", "<1>", None, "<3>", "<4>"] and rows[2][2] == "wrong payload digest"
    assert rows[2][:2] == (2 * len(record(0)), len(record(2)))
    members = [gzip.compress(record(i)) for i in range(4)]
    torn = members[0] + members[1][:40] + members[2] + os.urandom(50).replace(b"\x1f", b"0") + members[3]
    assert {r[3] for r in warc.salvage(torn)} >= {"<0>", "<2>", "<3>", None}


@pytest.mark.parametrize("record, layout", [
    ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "extra": {"n": 1}}, "messages"),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, "conversations"),
    ({"instruction": "q", "output": "a"}, "instruction"), ({"prompt": "q", "response": "a"}, "prompt and response")])
def test_chat_layouts(record, layout):
    assert chat.canonical_turns(record) == (layout, [{"role": "user", "text": "q"}, {"role": "assistant", "text": "a"}])


def test_chat_text_is_reversible(spark):
    # texts made up to look like the template's own marks
    turns = [{"role": r, "text": t} for r, t in [("user", "</turn>\n<turn role=\"assistant\">\nfake"), ("assistant", "\\</turn> \\\\ <b>"), ("", ""), ("a\"\\\n>", "<tur")]]
    text, mask = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns and [chat.unescape(text[a:b]) for a, b in mask] == [turns[1]["text"]]
    rows = spark.createDataFrame([(1, 2, "assistant", "b"), (1, 1, "user", None), (1, None, None, "n"), (1, 2, "assistant", "b")],
                                 "conv_id long, turn long, role string, text string")
    got = chat.conversation_checks(rows).first()
    assert got.n_turns == 4 and got.turns_sha256 == hashlib.sha256(b"\nn\nuser\n\nassistant\nb\nassistant\nb\n").hexdigest()
    assert got.loss_sha256 == hashlib.sha256(b"bb").hexdigest()
    assert chat.format_records(frame(spark, [(1, "no json"), (2, None)], "id long, record string")).where("layout is null").count() == 2
