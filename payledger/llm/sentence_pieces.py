"""SentencePiece encoding and decoding with an Aho-Corasick automaton."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payledger.llm.lexicon import Lexicon, flattened
from payledger.llm.shared import table
from payledger.llm.words import batch_rows

SPACE = "▁"
BATCH_CHARS = 1 << 19
_RUNS = re.compile(r" +[^ ]*|[^ ]+")


class PieceModel:
    """Encoder and decoder of a SentencePiece file.

    One pass of the automaton over a chunk names all pieces that end at each
    character, longest first along the output links; each relaxes the best
    score there from the score at its own start.  Characters that no piece
    covers become byte pieces.

    Files of the BPE kind score a piece by the rank of its merge (0, -1, -2,
    ...), and their texts are cut by merging, not by the best sum.  For them a
    piece may only follow another if merging would keep both apart, which
    leaves one path: the one that merging takes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        self.unknown = model.unk_id()
        self.bytes, self.text, self.pieces = {}, [], []
        self.automaton, self.ids, self.scores = ahocorasick.Automaton(), {}, []
        for i in range(n):
            piece, score = model.id_to_piece(i), model.get_score(i)
            self.pieces.append(piece)
            self.scores.append(score)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                self.ids[piece] = i
                self.automaton.add_word(piece, (i, len(piece), score))
        self.automaton.make_automaton()
        scores = [self.scores[i] for i in self.ids.values()]
        self.merges = all(s == int(s) and s <= 0 for s in scores)
        self.apart: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge characters while a pair makes a piece, best score first; stop
        before the whole text becomes one."""
        parts = list(text)
        while len(parts) > 2:
            best = max(
                ((self.scores[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None),
                default=None,
            )
            if best is None:
                break
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _parts(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge makes this one; None for a character."""
        if piece not in self.halves:
            parts = self._merge(self.pieces[piece]) if len(self.pieces[piece]) > 1 else []
            found = tuple(self.ids.get(x) for x in parts)
            self.halves[piece] = found if len(found) == 2 and None not in found else None
        return self.halves[piece]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a cut between two neighbouring pieces.

        Both are taken apart again, the later merge first; a better merge over
        the cut at any such moment would have come before.
        """
        key = (left, right)
        if (known := self.apart.get(key)) is not None:
            return known
        apart = True
        # The next merge on each side that had not happened yet: a merge over
        # the cut must be worse than it, or as good and further right.
        undone = None
        while True:
            over = self.ids.get(self.pieces[left] + self.pieces[right])
            if over is not None and (undone is None or self.scores[over] > undone[0] or self.scores[over] == undone[0] and undone[1] == "right"):
                apart = False
                break
            a, b = self._parts(left), self._parts(right)
            if a is None and b is None:
                break
            if b is None or a is not None and self.scores[left] < self.scores[right]:
                undone, left = (self.scores[left], "left"), a[1]
            else:
                undone, right = (self.scores[right], "right"), b[0]
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        self.apart[key] = apart
        return apart

    def encode_chunk(self, chunk: str) -> list[int]:
        n = len(chunk)
        best: list[float | None] = [None] * (n + 1)
        last: list = [None] * (n + 1)  # (piece, start); no piece: bytes
        best[0] = 0.0
        done = 0

        def uncovered(upto: int) -> None:
            # No piece ends at these characters: bytes carry on from the best before.
            for k in range(done + 1, upto + 1):
                if best[k] is None and best[k - 1] is not None and chunk[k - 1] not in self.ids:
                    best[k], last[k] = best[k - 1] + self.least, (None, k - 1)

        for end, (piece, length, score) in self.automaton.iter(chunk):
            end += 1
            if end - 1 > done:
                uncovered(end - 1)
                done = end - 1
            start = end - length
            before = best[start]
            if before is None or best[end] is not None and before + score <= best[end]:
                continue
            if self.merges and start and last[start][0] is not None and not self.stays_apart(last[start][0], piece):
                continue
            best[end], last[end] = before + score, (piece, start)
        uncovered(n)
        out: list[int] = []
        k = n
        while k:
            piece, start = last[k]
            if piece is None:
                out += [self.bytes.get(b, self.unknown) for b in reversed(chunk[start:k].encode("utf-8", "replace"))]
            else:
                out.append(piece)
            k = start
        return out[::-1]

    least = -1e6

    def chunks(self, text: str) -> list[str]:
        """The text in runs of spaces with the word after them.  No piece has a
        space after another character, so chunks are encoded one by one."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        return _RUNS.findall(f" {text}") if text[0] == " " or "  " in text else [f" {x}" for x in text.split(" ")]

    def encode(self, text: str) -> list[int]:
        return [i for chunk in self.chunks(text) for i in self.encode_chunk(chunk.replace(" ", SPACE))]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@cache
def _model(path: str) -> tuple[PieceModel, Lexicon]:
    model = PieceModel(path)
    return model, Lexicon(lambda chunks: flattened([model.encode_chunk(x.replace(" ", SPACE)) for x in chunks]))


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``restored``: whether decoding the ids
    gives the text back.

    A null text is empty and has no ids.  A text that itself holds the space
    mark U+2581 gets spaces in its place and is not restored.  Columns of
    ``docs`` with these names are replaced; all others stay.
    """
    added = ("piece_ids", "restored")
    kept = docs.drop(*added)
    schema = T.StructType([*kept.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lexicon = _model(path)

        def ready(rows: pa.RecordBatch, chunks: list, counts: list[int], texts: list[str]) -> pa.RecordBatch:
            ids, lengths = lexicon.ids(chunks)
            cuts = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
            plain = ids.tolist()
            restored = [model.decode(plain[a:b]) == text for a, b, text in zip(cuts, cuts[1:], texts)]
            arrays = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32))), pa.array(restored)]
            return pa.RecordBatch.from_arrays([*rows.columns, *arrays], names=[*rows.schema.names, *added])

        for batch in batches:
            first, chunks, counts, texts, chars = 0, [], [], [], 0
            for k, (text,) in enumerate(batch_rows(batch, "text")):
                text = text or ""
                own = model.chunks(text)
                chunks += own
                counts.append(len(own))
                texts.append(text)
                chars += len(text)
                if chars >= BATCH_CHARS or k + 1 == batch.num_rows:
                    yield ready(batch.slice(first, k + 1 - first), chunks, counts, texts)
                    first, chunks, counts, texts, chars = k + 1, [], [], [], 0

    return kept.mapInArrow(encoded, schema)


def piece_file(path: str | None = None) -> str:
    """``path``, or ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they give its text back."""
    return encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), piece_file(path)).drop("text")
