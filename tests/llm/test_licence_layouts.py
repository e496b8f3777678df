import textwrap

from cohortforge.llm import licences
from tests.llm.made_up import documents

# The holders are made up for the test.
NOTICES = ["", "Copyright (c) 2020 Made Up\n\n", "© Made Up, Inc.\n(c) 2021 Nobody\n\n", "Copyright The Made Up Authors. All rights reserved.\n\n"]


def layouts(text: str) -> list[str]:
    """The text as it is, on one line, and wrapped at many widths with its paragraphs kept apart or joined."""
    paragraphs = [" ".join(p.split()) for p in text.split("\n\n")]
    wrapped = ["\n\n".join(textwrap.fill(p, width) for p in paragraphs) for width in range(50, 131)]
    return [text, " ".join(paragraphs), *wrapped, *(textwrap.fill(" ".join(paragraphs), width) for width in range(50, 131))]


def test_entire_licences_are_found_in_every_layout(spark):
    entire = [(name, text) for name, text in licences.KNOWN_LICENCES if name in ("MIT", "ISC") and len(text) > 500 and not text.startswith(f"{name} License")]
    cases = [(name, t) for name, text in entire for notice in NOTICES for t in layouts(f"{name} License\n\n{notice}{text}")]
    known = licences.known_digests(spark, licences.KNOWN_LICENCES)
    rows = licences.licensed_documents(documents(spark, [text for _, text in cases]), known).orderBy("doc_id").collect()
    missed = [(*case, r.licenses) for case, r in zip(cases, rows, strict=True) if r.licenses != [case[0]] or not r.whole_text]
    assert not missed, (len(missed), missed[0])


def test_licence_with_other_terms_is_not_entire(spark):
    text = "Copyright (c) 2020 Made Up\nNot for sale.\n\n" + licences.KNOWN_LICENCES[0][1]
    known = licences.known_digests(spark, licences.KNOWN_LICENCES)
    assert [r.licenses for r in licences.licensed_documents(documents(spark, [text]), known).collect()] == [[]]
