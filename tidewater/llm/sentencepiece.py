"""Encoding texts into the pieces of a SentencePiece model, and decoding them."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from tidewater.session import read_table

SPACE = "▁"
#: Ways to cut a text into words with the spaces before them, the finest first. A model
#: gets the first that cuts none of its pieces, so that words can be encoded one by one.
WORDS = [re.compile(pattern.replace("_", SPACE), re.DOTALL)
         for pattern in ("_*[A-Za-zÀ-ɏ]+|_*[^_A-Za-zÀ-ɏ]+|_+", "_*[^_]+|_+", ".+")]
#: Words whose ids a Python worker remembers, and pairs of pieces whose order it remembers; some 100 MB in all.
REMEMBERED = 120_000
REMEMBERED_PAIRS = 250_000
#: How far the score of a character without a piece lies below that of the worst piece.
UNKNOWN = 10.0


class PieceEncoder(dict):
    """Best segmentation of words into pieces, by one pass over an Aho-Corasick automaton.

    The automaton reports, at every position, the pieces that end there, longest first
    along its output links. Each relaxes the best score of its end by that of its start plus
    its own. A character without a piece of its own becomes its bytes, or the unknown id.

    Models trained by merging pairs give no scores to add up: their pieces are what is
    left after merging neighbours, best merge first. There a piece relaxes its end
    only if merging would leave it apart from the piece before it, which holds for
    exactly one piece at every position.

    As a dictionary it maps words to their ids, as bytes of 32-bit numbers, and forgets
    all once full.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)):
                self.scores[piece], self.ids[piece] = library.get_score(i), np.int32(i).tobytes()
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.bytes = [library.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.has_bytes = library.is_byte(self.bytes[0])
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN
        self.merges = all(score == int(score) for score in self.scores.values())  # ranks, not log probabilities
        self.words = next(words for words in WORDS if all(map(words.fullmatch, self.ids)))
        self.parts: dict[str, tuple[str, ...]] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def joined_last(self, piece: str) -> tuple[str, ...]:
        """The two parts whose merge makes a piece: a character alone, none if merging never makes it."""
        known = self.parts.get(piece)
        if known is None:
            before = now = list(piece)
            while len(now) > 1:
                score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(now, now[1:])))
                if score == -np.inf:
                    break
                before, now = now, now[:-at] + [now[-at] + now[1 - at]] + now[2 - at:]
            known = self.parts[piece] = tuple(before) if now == [piece] else ()
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces leaves just them.

        Takes back, one by one, the merges beside their border, the latest first. Had the
        parts then at the border been a better pair than that merge, they would have joined.
        """
        undone = (-np.inf, 0)
        while (self.scores.get(left + right, -np.inf), 0) <= undone:
            made = [(self.scores[part], side) if len(part) > 1 else (np.inf, side)
                    for part, side in ((left, 1), (right, -1))]
            undone = min(made)
            if undone[0] == np.inf:
                return True
            if undone[1] > 0:
                left = self.joined_last(left)[-1]
            else:
                right = self.joined_last(right)[0]
        return False

    def last_by_merges(self, text: str) -> list[str]:
        """The last piece of the text up to each position, for pieces ranked by their merges."""
        last = ["", *text]
        settled = -1
        for end, piece in self.automaton.iter(text):
            if end == settled:
                continue
            pair = last[end + 1 - len(piece)], piece
            apart = self.apart.get(pair)
            if apart is None:
                apart = self.apart[pair] = bool(self.joined_last(piece)) and (not pair[0] or self.stay_apart(*pair))
            if apart:
                last[end + 1] = piece
                settled = end
        return last

    def last_by_scores(self, text: str) -> list[str]:
        """The last piece of the text up to each position, for pieces whose scores add up."""
        last = ["", *text]
        score = [0.0] + [-np.inf] * len(text)
        matches = chain(self.automaton.iter(text), [(len(text), "")])
        end, piece = next(matches)
        for i, char in enumerate(text):
            if char not in self.scores:
                score[i + 1] = score[i] + self.unknown
            while end == i:
                total = score[i + 1 - len(piece)] + self.scores[piece]
                if total > score[i + 1]:
                    last[i + 1], score[i + 1] = piece, total
                end, piece = next(matches)
        return last

    def segment(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already marked."""
        last = self.last_by_merges(text) if self.merges else self.last_by_scores(text)
        pieces, at = [], len(text)
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        return pieces[::-1]

    def spelled(self, char: str) -> bytes:
        """Ids of a character without a piece."""
        ids = [self.bytes[byte] for byte in char.encode()] if self.has_bytes else [self.library.unk_id()]
        return np.array(ids, np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = b"".join([self.ids.get(piece) or self.spelled(piece) for piece in self.segment(word)])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        words = self.words.findall(self.library.normalize(text or ""))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)


class PieceTable(list):
    """The text of every id, as bytes."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor) -> None:
        super().__init__(
            bytes([int(piece[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(library.id_to_piece, range(library.get_piece_size()))))

    def decode(self, ids: np.ndarray | None) -> str:
        joined = b"".join(map(self.__getitem__, [] if ids is None else ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@functools.lru_cache(maxsize=1)
def _table(model: bytes) -> PieceTable:
    return PieceTable(sentencepiece.SentencePieceProcessor(model_proto=model))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model_path: str) -> Column:
    """Ids of a whole text as an array of integers; a null or empty text has none.

    ``model_path`` names a SentencePiece model that the driver can read.
    """
    model = _read(model_path)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encoder = _encoder(model)
        return pd.Series([encoder.encode(each) for each in texts])

    return ids.asNondeterministic()(text)  # else Spark would encode anew for every use of the result


def decode(ids: Column, model_path: str) -> Column:
    """Text of an array of ids; null and empty arrays give an empty text.

    Joins the pieces, runs of byte pieces as UTF-8, and turns space marks into spaces
    but for the one that encoding puts before the text.
    """
    model = _read(model_path)

    @F.pandas_udf("string")
    def texts(arrays: pd.Series) -> pd.Series:
        table = _table(model)
        return pd.Series([table.decode(each) for each in arrays])

    return texts(ids)


def encode_checked(documents: DataFrame, text: str, model_path: str, slice_rows: int = 500) -> DataFrame:
    """``documents`` with the ``ids`` of their texts in place of these, and whether decoding gives each text back.

    Encodes and decodes in one pass and returns ``slice_rows`` rows at a time, so that a task never holds the ids of
    more. Adds ``ids`` and ``round_trip``; columns with those names are replaced. Null texts count as empty.
    """
    model = _read(model_path)
    documents = documents.drop(*{"ids", "round_trip"} - {text})
    others = [name for name in documents.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = _encoder(model), PieceTable(_encoder(model).library)
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                rows = batch.slice(at, slice_rows)
                texts = rows[text].to_pylist()
                ids = [encoder.encode(each) for each in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
                same = pa.array([table.decode(each) == (before or "") for each, before in zip(ids, texts)])
                yield pa.RecordBatch.from_arrays([*(rows[name] for name in others), lists, same], [*others, "ids", "round_trip"])

    schema = StructType([*(documents.schema[name] for name in others), StructField("ids", ArrayType(IntegerType())),
                         StructField("round_trip", BooleanType())])
    return documents.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding gives the text back."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_checked(read_table(spark, table_dir, "documents").select("doc_id", "text"), "text", path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
