"""Small made-up document tables with odd rows. All texts are invented for the tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, words string, band string, label int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(("ba", "ke", "lo", "mi", "ru", "é")) for _ in range(rng.randint(1, 5))) for _ in range(words)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank and one-word texts, exact and near copies, shared passages, periodic and very long texts."""
    base, passage = prose(1, 300), prose(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    far = [w if k % 9 else "other" for k, w in enumerate(base)]
    texts = [None, "", " \n\t ", "word", "two words", " ".join(base), " ".join(base), "\n".join(base), " ".join(near), " ".join(far)]
    texts += [" ".join([*prose(k, 30), *passage, *prose(k + 50, 20)]) for k in range(10, 16)]
    texts += ["la " * 400, "la " * 300 + "end", " ".join(prose(3, 30_000)), "A b C d E", "a B c D e", "x\x00y 😀 中文 <|endoftext|>  z"]
    return texts + [None, ""]


def documents(spark, texts=None):
    """The texts as a table whose further columns carry names that operators use themselves."""
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(7 * k + 3, t, "en", "s", len(t or ""), "w", "b", k) for k, t in enumerate(texts)], COLUMNS)
