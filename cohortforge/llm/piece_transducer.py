"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Three machines are compiled from a model file: the normaliser (a leading space, and a visible mark for every space), the pieces,
and byte pieces for characters that no piece covers. Encoding composes them with a text and takes the path of least weight.

In a model of merge operations, two neighbouring pieces can only stand next to each other if merging their joined text leads
back to the same two. Such a step weighs nothing, any other is infinitely heavy. Exactly one path to each place in a text
then has a finite weight, and it gives the ids that applying the merges would.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"


def run_pattern(apart: str = "") -> re.Pattern:
    """Matches spaces with the letters, or with the other characters, that follow them; ``apart`` never counts as letters."""
    letter = rf"[^\W\d_{re.escape(apart)}]"
    return re.compile(rf"{SPACE}*{letter}+|{SPACE}*(?:(?!{letter})[^{SPACE}])+|{SPACE}+")


class PieceTransducer:
    """Encodes and decodes texts under a SentencePiece model of type BPE with byte pieces.

    A null character, line break or any other character without a piece becomes its UTF-8 bytes. Decoding gives back the text
    exactly, unless it contains the space mark itself (U+2581), which comes back as a space.
    """

    def __init__(self, model: bytes, cached_runs: int = 1 << 19):
        proto = model_pb2.ModelProto.FromString(model)
        spec, kind = proto.normalizer_spec, model_pb2.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must be of type BPE with byte fallback")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("the model must keep characters and white space as they are")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        self.bytes = [0] * 256
        self.surface = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == kind.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kind.NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
        # The piece transducer's states: every beginning of a piece, and whether a piece ends there.
        self.states = {p[:k]: False for p in self.pieces for k in range(1, len(p))} | dict.fromkeys(self.pieces, True)
        # Where no piece reaches over the end of a run, runs can be encoded one by one.
        mixed = [p for p in self.pieces if not run_pattern().fullmatch(p)]
        self.run = run_pattern("".join(mixed).replace(SPACE, ""))
        self.separable = all(map(self.run.fullmatch, self.pieces))
        self.order = {piece: -score for piece, (_, score) in self.pieces.items()}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.steps: dict[tuple[str, str], bool] = {}
        self.runs: dict[str, bytes] = {}
        self.cached_runs = cached_runs

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the piece's last merge joins; None if merging its characters doesn't lead to it."""
        if piece not in self.halves:
            parts, last = list(piece), None
            while len(parts) > 1:
                # The earliest merge goes first, the leftmost among equals.
                pairs = [(self.order[t], k) for k in range(len(parts) - 1) if (t := parts[k] + parts[k + 1]) in self.order]
                if not pairs:
                    last = None
                    break
                k = min(pairs)[1]
                last = parts[k], parts[k + 1]
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.halves[piece] = last
        return self.halves[piece]

    def _allowed(self, before: str, piece: str) -> bool:
        """Whether the step from one piece to the next has a finite weight; ``before`` is empty where nothing can merge.

        Takes the merges of both pieces back, latest first. The step is forbidden if the parts that then touch would
        have merged before the merge just taken back.
        """
        allowed, left, right, limit = len(piece) == 1 or self._halves(piece) is not None, before, piece, float("inf")
        while allowed and left:
            if self.order.get(left + right, limit) < limit:
                allowed = False
            elif len(left) == len(right) == 1:
                break
            elif len(right) == 1 or len(left) > 1 and self.order[left] > self.order[right]:
                limit, left = self.order[left], self._halves(left)[1]
            else:
                limit, right = self.order[right] + 1, self._halves(right)[0]
        self.steps[before, piece] = allowed
        return allowed

    def _shortest_path(self, run: str) -> bytes:
        """Ids on the path of finite weight through a normalised text."""
        # The piece that ends at each place on the way there, or a character that has none.
        ends: list[str | None] = [""] + [None] * len(run)
        states, steps = self.states, self.steps
        for start, first in enumerate(run):
            before = ends[start]
            if before is None:
                continue
            if first not in self.pieces:
                ends[start + 1] = first
                continue
            if before not in self.pieces:
                before = ""
            for end in range(start + 1, len(run) + 1):
                piece = run[start:end]
                final = states.get(piece)
                if final is None:
                    break
                if final and ends[end] is None and (known if (known := steps.get((before, piece))) is not None else self._allowed(before, piece)):
                    ends[end] = piece
        ids, place = [], len(run)
        while place:
            piece = ends[place]
            ids += [self.pieces[piece][0]] if piece in self.pieces else [self.bytes[b] for b in reversed(piece.encode())]
            place -= len(piece)
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, without begin or end marks; none for an empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        text = self.prefix + text.replace(" ", SPACE)
        found = []
        for run in self.run.findall(text) if self.separable else [text]:
            ids = self.runs.get(run)
            if ids is None:
                if len(self.runs) >= self.cached_runs:
                    self.runs.clear()
                ids = self.runs[run] = self._shortest_path(run)
            found.append(ids)
        return np.frombuffer(b"".join(found), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; byte pieces that form no character become replacement characters."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """One transducer per Python process, so that a worker's next task finds the runs and steps it has met."""
    return PieceTransducer(model)


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content, read where the job is planned, so that tasks need no file of their own."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def encoded_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Every text's piece ids, and whether decoding them gives the text back: (doc_id, n_tokens, token_ids, restored).

    A null text has null ids and an empty one none; both count as restored. Only ``doc_id`` and ``text`` are read. An empty
    table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            texts = [text.as_py() for text in batch.column(1)]
            ids = [transducer.encode(text or "") for text in texts]
            sizes = [len(i) for i in ids]
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)),
                mask=pa.array([text is None for text in texts]),
            )
            restored = [transducer.decode(i) == (text or "") for i, text in zip(ids, texts)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), lists, restored], ["doc_id", "n_tokens", "token_ids", "restored"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every text of the ``documents`` table; ``model`` is the path of a SentencePiece model."""
    return encoded_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model_bytes(model))
