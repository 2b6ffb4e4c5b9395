"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A merge list gives every symbol sequence exactly one encoding, and the last
token of each prefix's encoding is unique. So a word is encoded in one scan:
an automaton over the vocabulary with suffix links reports the tokens that end
at each position; the one that may follow the last token of the prefix before
it is stored; the back-pointers from the end then spell the ids. Whether two
tokens may stand side by side is decided from the merge list alone.

The vocabulary file is JSON as the ``tokenizers`` library writes it: canonical
composition, white space dropped, lower case, byte symbols, a word-end suffix,
and special tokens that are recognised inside texts. The driver reads it once
and ships its content with the function, so executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.tables import read_documents

NEVER = 1 << 40
#: Words, and pairs of tokens, that one worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Characters outside blocks whose letters, digits and case pairs have long been
#: settled (Latin, Greek, Cyrillic, general punctuation, currency, arrows, kana,
#: common Han). Texts that hold any are split by the library's own tables, as are
#: those with the control characters that only Python takes for white space.
UNSETTLED = regex.compile(
    r"[^\x00-\u0530\u2000-\u2064\u20a0-\u20bf\u2190-\u23ff\u3041-\u3096\u4e00-\u9fa5]")
CONTROL = regex.compile(r"[\x1c-\x1f]")


class Remembered(dict):
    """Results of ``find`` by argument, dropped altogether once they are many."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.find(key)
        return found


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in set(printable) else chr(next(rest)) for b in range(256)]


class PrefixEncoder:
    """Encodes words under one merge list.

    Raises ValueError if a merge is listed before a token it needs, or if two
    merges make the same token: prefixes then need not have a unique last token.
    """

    def __init__(self, definition: str):
        self.definition = definition
        model = json.loads(definition)
        self.specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        word_split = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(word_split).findall
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")"
        ) if self.specials else None
        self.library = None
        self.symbols = byte_symbols()
        bpe = model["model"]
        self.vocabulary, self.end = bpe["vocab"], bpe["end_of_word_suffix"] or ""
        self._read_merges(bpe["merges"])
        self.by_word = Remembered(self._encode_word)
        self.by_chunk = Remembered(self._encode_chunk)
        self.clash = Remembered(lambda pair: self._joined(
            self.right_edge[pair >> 32], self.left_edge[pair & 0xFFFFFFFF]))

    def _read_merges(self, merges: list) -> None:
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        ids = self.vocabulary
        self.rank: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(pairs):
            a, b, whole = ids[left], ids[right], ids[left + right]
            if whole in made:
                raise ValueError(f"two merges make {left + right!r}")
            self.rank[a, b] = rank
            made[whole] = (a, b, rank)
        created = {t: m[2] for t, m in made.items()}
        for a, b, rank in made.values():
            if created.get(a, -1) >= rank or created.get(b, -1) >= rank:
                raise ValueError("a merge is listed before a token it needs")
        # The tokens that stand at a token's right and left edge while it is
        # built, each with the rank of the merge that takes it up.
        self.right_edge: dict[int, tuple] = {}
        self.left_edge: dict[int, tuple] = {}
        whole_tokens = [t for t in sorted(ids.values()) if t not in made]
        for t in whole_tokens:
            self.right_edge[t] = self.left_edge[t] = ((t, NEVER),)
        reachable = set(whole_tokens)
        for t, (a, b, rank) in made.items():
            taken = lambda edge, r=rank: ((edge[0][0], r), *edge[1:])
            right, left = taken(self.right_edge[b]), taken(self.left_edge[a])
            if a in reachable and b in reachable and not self._joined(
                    taken(self.right_edge[a]), taken(self.left_edge[b]), rank):
                reachable.add(t)
            self.right_edge[t] = ((t, NEVER), *right)
            self.left_edge[t] = ((t, NEVER), *left)
        # The automaton reads one character for each byte; a word's last byte
        # carries the word-end suffix and is a symbol of its own.
        self.inner = {s: chr(i) for i, s in enumerate(self.symbols)}
        self.last_symbol = [chr(256 * bool(self.end) + i) for i in range(256)]
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            ends = bool(self.end) and token.endswith(self.end)
            body = token[:len(token) - len(self.end)] if ends else token
            if i in reachable and body and all(c in self.inner for c in body):
                key = "".join(self.inner[c] for c in body[:-1]) + (
                    self.last_symbol[ord(self.inner[body[-1]])] if ends else self.inner[body[-1]])
                self.automaton.add_word(key, (len(body), i))
        self.automaton.make_automaton()

    def _joined(self, right_edge: tuple, left_edge: tuple, below: int = NEVER) -> bool:
        """Whether some merge ranked under ``below`` would join the two edges
        before both tokens are complete. Equal merges apply from the left."""
        for a, a_taken in right_edge:
            for b, b_taken in left_edge:
                r = self.rank.get((a, b), NEVER)
                if r < below and r < a_taken and r <= b_taken:
                    return True
        return False

    def _encode_word(self, word: str) -> bytes:
        """Ids (int32, native order) of one lower-case word."""
        text = word if word.isascii() else word.encode().decode("latin-1")
        text = text[:-1] + self.last_symbol[ord(text[-1])]
        last, back, clash = [-1] * (len(text) + 1), [0] * (len(text) + 1), self.clash
        for end, (length, token) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                start = end - length
                if not start:
                    last[end] = token
                elif (before := last[start]) >= 0 and not clash[before << 32 | token]:
                    last[end], back[end] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = back[at]
        ids.reverse()
        return array("i", ids).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """``chunk`` holds no white space, which no word spans."""
        if not chunk.isascii():
            # Letters are lowered one by one, so a final sigma stays a plain one.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        if chunk.isalpha() and len(chunk) < 64:
            return self.by_word[chunk]
        return b"".join([self.by_word[w] if len(w) < 64 else self._encode_word(w)
                         for w in self.words(chunk)])

    def _piece(self, text: str) -> bytes:
        if not text.isascii() and UNSETTLED.search(text) or CONTROL.search(text):
            return b"".join(map(self._encode_word, self._split_by_library(text)))
        chunks = text.split()
        if len(text) > 256 * len(chunks):  # few and long: not worth remembering
            return b"".join(map(self._encode_chunk, chunks))
        return b"".join(map(self.by_chunk.__getitem__, chunks))

    def _split_by_library(self, text: str) -> list[str]:
        from tokenizers import Tokenizer

        self.library = self.library or Tokenizer.from_str(self.definition)
        lowered = self.library.normalizer.normalize_str(text)
        values = {symbol: value for value, symbol in enumerate(self.symbols)}
        return [bytes(values[c] for c in word).decode()
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(lowered)]

    def encode(self, text: str | None) -> bytes:
        """Ids (int32, native order) of a whole text; none for null."""
        if not text:
            return b""
        if self.special_split is None or not self.special_split.search(text):
            return self._piece(text)
        return b"".join(
            np.array([self.specials[part]], np.int32).tobytes() if part in self.specials
            else self._piece(part) for part in self.special_split.split(text) if part)


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(text: Column | str, vocabulary: str | None = None) -> Column:
    """Token ids (array<int>) of a text column; a null text has no tokens."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        definition = file.read()
    # A worker process keeps a broadcast value from task to task, and with it the
    # encoder put there and the words that this remembers.
    shared = SparkSession.active().sparkContext.broadcast({"definition": definition})

    def encode_batches(batches):
        kept = shared.value
        encoder = kept.get("encoder") or kept.setdefault("encoder", PrefixEncoder(kept["definition"]))
        for texts in batches:
            parts = [encoder.encode(t.as_py()) for t in texts]
            offsets = np.zeros(len(parts) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
            values = pa.array(np.frombuffer(b"".join(parts), np.int32))
            yield pa.ListArray.from_arrays(pa.array(offsets), values)

    return F.arrow_udf(encode_batches, "array<int>", F.ArrowUDFType.SCALAR_ITER)(text)


def spell(ids: Column | str, names: list[str | None]) -> Column:
    """The names of an array of ids, joined by single spaces. Null ids give
    null; numbers without a name are skipped."""
    table = F.from_json(F.lit(json.dumps(names)), "array<string>")
    return F.array_join(F.transform(ids, lambda i: F.get(table, i)), " ")


def decode(ids: Column | str, vocabulary: str | None = None) -> Column:
    """The tokens of an id array, special ones included, joined by spaces.

    The vocabularies read here carry no decoder, for which the published
    behaviour is exactly this. Null ids give null; ids outside the vocabulary
    are skipped.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        model = json.load(file)
    ids_of = {**model["model"]["vocab"], **{t["content"]: t["id"] for t in model["added_tokens"]}}
    tokens: list[str | None] = [None] * (max(ids_of.values()) + 1)
    for token, i in ids_of.items():
        tokens[i] = token
    return spell(ids, tokens)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with column ``token_ids``, replacing one of that name.

    Needs column ``text``; every other column passes through. Empty and null
    texts get an empty array, repeated rows the same ids, an empty table none.
    """
    return docs.withColumn("token_ids", encode("text", vocabulary))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the
    text they decode to, by which two encoders can be compared."""
    encoded = encode_documents(read_documents(spark, data_dir).select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("token_ids"), 256).alias("decoded_sha256"))
