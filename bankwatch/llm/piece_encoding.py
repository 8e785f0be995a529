"""Encode texts to the token ids of a merge-type piece vocabulary, and decode them.

Encoding starts from single characters. An agenda holds every pair of adjacent
symbols whose joined text is a piece; the pair with the best score is merged
first, the leftmost of equals, until no pair is left. Characters outside the
vocabulary become byte pieces.

No piece holds a space mark after another character, so a merge never reaches
across the start of a word. Each word's agenda therefore stands alone, a word is
encoded once however often a text repeats it, and the agendas of all new words
of an Arrow batch are worked off together in numpy: each round merges the best
pair of every word that still has one. The sentencepiece library encodes the
same new words as a check, and a difference stops the job.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankwatch.llm.tables import read

SPACE = "▁"
#: Encoded words a task keeps; beyond this it starts afresh.
KEPT_WORDS = 400_000
TEXTS_AT_ONCE = 500
#: New words whose agendas are worked off together.
WORDS_AT_ONCE = 50_000
#: Longer words get an agenda of their own, a heap.
LONG_WORD = 64
NO_PAIR = np.iinfo(np.int64).max


class PieceCodec:
    """Encoder and decoder for a model of the sentencepiece library, given as bytes."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.vocab_size()
        pieces = {
            sp.id_to_piece(i): i
            for i in range(size)
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))
        }
        if any(sp.is_unused(i) for i in range(size)):
            raise ValueError("vocabularies with unused pieces are not supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("a piece spans words, so words cannot be encoded one by one")
        if any("\n" in p for p in pieces):
            raise ValueError("a piece holds a line end, so lines cannot be encoded one by one")
        if sp.encode_as_pieces("a  b")[:1] != sp.encode_as_pieces("a")[:1] or sp.decode(sp.encode(" a ")) != " a ":
            raise ValueError("the model changes white space, which this encoder does not")
        self.size = size
        self.codes = {p: i for p, i in pieces.items() if len(p) == 1}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Symbols are piece ids, or size + code point for characters without a piece.
        self.symbols = size + 0x110000
        scores = np.array([sp.get_score(i) for i in range(size)])
        order = np.unique(-scores, return_inverse=True)[1]
        pairs = {}
        symbol = lambda text: pieces.get(text, size + ord(text) if len(text) == 1 else None)
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.symbols + right] = i
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.pair_order = order[self.pair_ids].astype(np.int64)
        self.pairs = {k: (int(order[i]), i) for k, i in pairs.items()}
        self.text_of = {i: p.replace(SPACE, " ") for p, i in pieces.items()}
        self.text_of |= {i: bytes([b]).decode("utf-8", "surrogateescape") for b, i in enumerate(self.byte_ids)}
        self.digits = [str(i) for i in range(size)]
        self.words: dict[str, bytes] = {}  # with 32-bit symbols

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge order (NO_PAIR if none) and merged piece of symbol pairs."""
        keys = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_order[at], NO_PAIR), self.pair_ids[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """Symbols of each word after all merges, as 32-bit integers."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        distinct, where = np.unique(points, return_inverse=True)
        codes = [self.codes.get(chr(c), self.size + int(c)) for c in distinct]
        symbols = np.array(codes, dtype=np.int64)[where] if len(points) else np.zeros(0, np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        n = len(symbols)
        # The agenda: per symbol the merge order of the pair it begins.
        after = np.append(np.arange(1, n), -1)
        before = np.arange(-1, n - 1)
        if n:
            ends = np.cumsum(lengths) - 1
            after[ends[lengths > 0]] = -1
            before[(np.cumsum(lengths) - lengths)[lengths > 0]] = -1
        alive = np.ones(n, dtype=bool)
        order = np.full(n, NO_PAIR)
        joined = np.zeros(n, dtype=np.int64)

        def renew(at: np.ndarray) -> None:
            order[at] = NO_PAIR
            at = at[after[at] >= 0]
            order[at], joined[at] = self._lookup(symbols[at], symbols[after[at]])

        renew(np.arange(n))
        waiting = np.flatnonzero(order < NO_PAIR)
        listed = order < NO_PAIR
        while len(waiting):
            owner = word[waiting]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            # Order and position in one number: the least is the best, leftmost pair.
            best = np.minimum.reduceat(order[waiting] * n + waiting, first) % n
            gone = after[best]
            symbols[best] = joined[best]
            alive[gone] = False
            order[gone] = NO_PAIR
            after[best] = after[gone]
            follows = after[best]
            before[follows[follows >= 0]] = best[follows >= 0]
            renew(best)
            previous = before[best]
            renew(previous[previous >= 0])
            # A merge can also open a pair that its left neighbour begins.
            opened = previous[previous >= 0]
            opened = opened[~listed[opened] & (order[opened] < NO_PAIR)]
            still = order[waiting] < NO_PAIR
            listed[waiting[~still]] = False
            waiting = waiting[still]
            if len(opened):
                listed[opened] = True
                waiting = np.insert(waiting, np.searchsorted(waiting, opened), opened)
        kept = np.flatnonzero(alive)
        bounds = (4 * np.searchsorted(word[kept], np.arange(len(words) + 1))).tolist()
        out = symbols[kept].astype(np.int32).tobytes()
        return [out[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def merge_long(self, word: str) -> bytes:
        """Symbols of one word after all merges, from a heap of pairs."""
        symbols = [self.codes.get(c, self.size + ord(c)) for c in word]
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def add(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                left, right = symbols[at], symbols[after[at]]
                if found := self.pairs.get(left * self.symbols + right):
                    heapq.heappush(agenda, (found[0], at, left, right))

        for at in range(len(symbols)):
            add(at)
        while agenda:
            _, at, left, right = heapq.heappop(agenda)
            gone = after[at]
            if symbols[at] != left or gone < 0 or symbols[gone] != right:
                continue  # one of the two was merged meanwhile
            symbols[at], symbols[gone] = self.pairs[left * self.symbols + right][1], -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            add(before[at])
            add(at)
        return np.array([s for s in symbols if s >= 0], dtype=np.int32).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode new words, and check them against the library."""
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            short = iter(self.merge([w for w in some if len(w) <= LONG_WORD]))
            own = [next(short) if len(w) <= LONG_WORD else self.merge_long(w) for w in some]
            self.words.update(zip(some, own, strict=True))
            # The library puts a space mark before a text: a word brings its own,
            # any other part of a text goes after a line end.
            starts = [w for w in some if w[0] == SPACE and w != SPACE]
            inner = [w for w in some if w[0] != SPACE]
            theirs = self.library.encode([w[1:] for w in starts], num_threads=1)
            theirs += [ids[2:] for ids in self.library.encode(["\n" + w for w in inner], num_threads=1)]
            if self.ids_of(starts + inner) != list(chain.from_iterable(theirs)):
                raise ValueError("the ids of some words differ from the library's")

    def ids_of(self, parts: list[str]) -> list[int]:
        """The ids of known words in a row."""
        symbols = np.frombuffer(b"".join(map(self.words.__getitem__, parts)), dtype=np.int32)
        if not len(symbols) or symbols.max() < self.size:
            return symbols.tolist()
        ids: list[int] = []
        for s in symbols.tolist():
            ids += [s] if s < self.size else [self.byte_ids[b] for b in chr(s - self.size).encode()]
        return ids

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        split = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+").findall
        parts = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*parts).difference(self.words)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set().union(*parts)
        self.learn(list(new))
        yield from map(self.ids_of, parts)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space mark that encoding puts first."""
        text = "".join(map(self.text_of.__getitem__, ids))
        if not text.isascii():
            # Byte pieces stand as surrogates until their neighbours are there.
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:]


_CODECS: dict[bytes, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """The process's codec for a model: its tables serve all tasks of a worker."""
    key = hashlib.sha256(model).digest()
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def encode_column(df: DataFrame, model_path: str, column: str = "text") -> DataFrame:
    """Add ``ids`` (comma-joined), ``n_tokens`` and ``decoded`` for a text column.

    A null or empty text has no ids and decodes to an empty text. Result columns
    replace input columns of the same name; all other columns stay.
    ``model_path`` is read once, on the driver; the file's bytes go to the
    executors.
    """
    spark = df.sparkSession
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    rest = [c for c in df.columns if c not in ("ids", "n_tokens", "decoded")]
    source = df.select(*rest)
    schema = StructType([*source.schema]).add("ids", "string").add("n_tokens", "long").add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model.value)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(start, TEXTS_AT_ONCE)
                    ids = list(codec.encode([t or "" for t in part.column(column).to_pylist()]))
                    arrays = [
                        pa.array([",".join(map(codec.digits.__getitem__, i)) for i in ids]),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([codec.decode(i) for i in ids]),
                    ]
                    names = [*part.schema.names, "ids", "n_tokens", "decoded"]
                    yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=names)
        finally:
            codec.words.clear()  # a worker outlives its tasks

    return source.mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_column(docs, model_path or default_model())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
