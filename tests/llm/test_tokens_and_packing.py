import os
import random
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortforge.llm.best_fit import best_fit_decreasing, bins_needed, repacked
from cohortforge.llm.packing import packed_pieces
from cohortforge.llm.piece_transducer import MODEL_FILE, PieceTransducer, encoded_texts, model_bytes
from cohortforge.llm.token_matrices import token_matrices
from cohortforge.llm.tokens import TOKENIZER_FILE, TextEncoder, tokenizer_json
from tests.llm.made_up import documents, odd_texts


def scraps(seed, count):
    """Made-up strings of white space, words, symbols and characters without a piece."""
    rng, parts = random.Random(seed), [" ", "  ", "\n", "\t", "a", "the", "'s", "ing", "1", "23", "é", ".", "中", "😀", "\x00", "²", "<|endoftext|>", "\x85"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 10))) for _ in range(count)]


@pytest.fixture(scope="module")
def reference_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_text_encoder_equals_the_tokenizer(reference_ids):
    encoder = TextEncoder(tokenizer_json())
    for text in scraps(1, 5_000) + odd_texts():
        assert np.frombuffer(encoder.document(text), "<u4").tolist() == reference_ids(text), repr(text)


def test_transducer_equals_sentencepiece_and_round_trips():
    transducer = PieceTransducer(model_bytes())
    usual = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    for text in scraps(2, 5_000) + [t or "" for t in odd_texts()]:
        ids = transducer.encode(text)
        assert ids.tolist() == usual.encode(text), repr(text)
        assert transducer.decode(ids) == text


def test_encoded_table(spark):
    rows = encoded_texts(documents(spark), model_bytes()).orderBy("doc_id").collect()
    assert all(r.restored for r in rows) and len(rows) == len(odd_texts())
    assert rows[0].token_ids is None and rows[1].token_ids == []
    assert encoded_texts(documents(spark, []), model_bytes()).count() == 0


def test_best_fit_equals_a_plain_one_and_never_beats_the_bound():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.choice([1, 5, 16, 31, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            room = min((r for r in rooms if r >= length), default=None)
            if room is not None:
                rooms.remove(room)
            rooms.append((room or capacity) - length)
        place, offset, used = best_fit_decreasing(lengths, capacity)
        assert used == len(rooms) >= bins_needed(lengths, capacity)
        cells = {(p, o + k) for p, o, n in zip(place.tolist(), offset.tolist(), lengths) for k in range(n)}
        assert len(cells) == sum(lengths) and all(o < capacity for _, o in cells)


def test_bound_knows_halves_and_thirds():
    assert bins_needed([6] * 5, 10) == 5
    assert bins_needed([4] * 9, 10) == 5
    assert bins_needed([], 10) == 0


def test_packed_pieces_hold_every_token_once(spark, reference_ids):
    docs = documents(spark)
    ids = {r.doc_id: reference_ids(r.text) for r in docs.collect()}
    rows = packed_pieces(docs, tokenizer_json()).collect()
    pieces, sequences = {}, {}
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length and crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, own in ids.items():
        found = sorted(pieces[doc_id])
        assert [p for p, _, _ in found] == list(range(-(-len(own) // 1024))) and sum(n for _, _, n in found) == len(own)
        assert all(n == 1024 for _, _, n in found[1:])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) == -(-sum(map(len, ids.values())) // 1024)
    assert packed_pieces(documents(spark, []), tokenizer_json()).count() == 0


def test_token_matrices_give_back_every_document(spark, reference_ids):
    docs = documents(spark)
    found = {}
    for r in token_matrices(docs, tokenizer_json(), 256).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        ends = [*r.cumulative_lengths, 256]
        assert len(ids) == len(positions) == 256 and (ids[r.cumulative_lengths[-1] :] == 2).all()
        assert positions.tolist() == [k for a, b in zip(ends, ends[1:]) for k in range(b - a)]
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, ends, ends[1:]):
            found.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    joined = {i: [t for s in sorted(parts) for t in parts[s]] for i, parts in found.items()}
    assert joined == {r.doc_id: reference_ids(r.text) for r in docs.collect()}
    assert token_matrices(documents(spark, []), tokenizer_json()).count() == 0


def test_repacking_closes_a_gap_that_decreasing_order_leaves():
    lengths = [460, 402, 302, 290, 287, 286, 286, 281, 270]
    assert best_fit_decreasing(lengths, 1024)[2] == 4 and bins_needed(lengths, 1024) == 3
    place, offset, used = repacked(lengths, 1024, 20, 1)
    cells = {(p, o + k) for p, o, n in zip(place.tolist(), offset.tolist(), lengths) for k in range(n)}
    assert used == 3 and len(cells) == sum(lengths) and all(o < 1024 for _, o in cells)
