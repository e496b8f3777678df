import textwrap

from cohortforge.llm import licences
from tests.llm.made_up import documents


def test_long_licences_are_found_as_published_and_rewrapped(spark):
    """The holder is made up for the test."""
    texts = {name: text for name, text in licences.KNOWN_LICENCES if len(text) > 1_200 and name not in ("MIT", "ISC")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"} <= set(texts)
    cases = []
    for name, text in texts.items():
        text = text.replace("BSD 3-Clause License\n", "BSD 3-Clause License\n\nCopyright (c) 2020, Made Up\n\n")
        cases += [(name, t) for t in (text, " ".join(text.split()), *(textwrap.fill(" ".join(text.split()), w) for w in (60, 72, 79, 100)))]
    known = licences.known_digests(spark, licences.KNOWN_LICENCES)
    rows = licences.licensed_documents(documents(spark, [text for _, text in cases]), known).orderBy("doc_id").collect()
    missed = [(case[0], k % 6) for k, (case, r) in enumerate(zip(cases, rows, strict=True)) if case[0] not in r.licenses or not r.whole_text]
    assert not missed, missed
