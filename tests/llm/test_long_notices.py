from cohortforge.llm import licences
from tests.llm.made_up import documents


def test_notices_of_many_holders_hide_no_licence(spark):
    """The holders are made up for the test."""
    mit, holders = licences.KNOWN_LICENCES[0][1], ", ".join(f"Made Up Holder {k}" for k in range(60))
    texts = [
        f"MIT License Copyright (c) 2020 {holders} " + " ".join(mit.split()),
        f"Copyright (c) 2020 {holders} " + " ".join(mit.split()),
        "MIT License\n\nCopyright (c) 2020 " + holders.replace("9, ", "9,\n    ") + "\n\n" + mit,
        f"MIT License\nCopyright (c) 2020 {holders}\nAll rights reserved.\n{mit}",
        "c " * 50_000 + "and a © " + "more " * 50_000,
    ]
    known = licences.known_digests(spark, licences.KNOWN_LICENCES)
    rows = licences.licensed_documents(documents(spark, texts), known).orderBy("doc_id").collect()
    assert [(r.licenses, r.whole_text) for r in rows] == [(["MIT"], True)] * 4 + [([], False)]
