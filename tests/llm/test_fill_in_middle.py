"""Rearranged documents against string slicing, and the exact way back."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from cohortforge.llm.fill_in_middle import Choices, exchange, fill_in_middle, rearrange, restore, restored_text

TEXTS = [None, "", "a", "ab", "one two three", "ñandú → 漢字 😀 end", "has <S> inside", "ends with <", "<<P", "long words " * 20_000]


@given(st.binary(max_size=40), st.data())
def test_exchanged_blocks_change_places(data, draw):
    start, cut, end = sorted(draw.draw(st.integers(0, len(data))) for _ in range(3))
    buffer = bytearray(data)
    exchange(buffer, start, cut, end)
    assert buffer == data[:start] + data[cut:end] + data[start:cut] + data[end:]


@given(st.text("ab<>PSMñ😀", max_size=30), st.data(), st.booleans())
def test_rearranged_texts_come_back(text, draw, suffix_first):
    data = text.encode()
    if not any(s in data for s in (b"<P>", b"<S>", b"<M>")):
        a, b = sorted(draw.draw(st.integers(0, len(data))) for _ in range(2))
        parts = (b"<S>" + data[b:], b"<P>" + data[:a]) if suffix_first else (b"<P>" + data[:a], b"<S>" + data[b:])
        output = bytes(rearrange(data, a, b, suffix_first))
        assert output == b"".join(parts) + b"<M>" + data[a:b]
        assert restore(output, "spm" if suffix_first else "psm") == data


def _expected(doc_id, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_is_cut_by_its_id(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "other") for i in range(200)] + [(None, "no id", "x"), (7, TEXTS[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    done = fill_in_middle(docs)
    done = done.withColumn("back", restored_text(done["output"], done["form"]))
    found = sorted(map(tuple, done.collect()), key=str)
    assert found == sorted(((i, *_expected(i, t), t or "") for i, t, _ in rows), key=str)
    assert {"plain", "psm", "spm"} == {r[2] for r in found}


def test_choices_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], "doc_id long, text string")
    assert {r.form for r in fill_in_middle(docs, Choices(rearranged=0)).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, Choices(100, 100)).collect()} == {"spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []
