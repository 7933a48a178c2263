"""Records with the fields of several layouts, and layouts of the caller's own."""

from __future__ import annotations

import json

import pytest

from roadlens.llm import chat

# chat turns made up for the test
SAID = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]


@pytest.mark.parametrize("record, layout, asked", [
    ({"prompt": "q", "messages": SAID}, "messages", "q"),
    ({"instruction": "q", "context": "c", "response": "a"}, "instruction with context", "q\nc"),
    ({"question": "q", "context": "c", "answer": "a"}, "question and answer", "q")])
def test_mixed_fields(record, layout, asked):
    assert chat.canonical_turns(record) == (layout, [{"role": "user", "text": asked}, {"role": "assistant", "text": "a"}])


def test_own_layouts(spark):
    own = chat.Layout("own", fields=(("ask", "user"), ("reply", "assistant")))
    rows = spark.createDataFrame([(1, json.dumps({"ask": "q", "reply": "a"}))], "id long, record string")
    assert chat.format_records(rows, layouts=(*chat.LAYOUTS, own)).first().layout == "own"
