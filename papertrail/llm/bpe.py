"""Byte-pair encoding and decoding of whole texts with a bounded look-ahead.

:class:`Transducer` reads a tokenizer file (byte-level BPE with a word-end mark)
and computes from its merge list how many symbols to the right can still change a
token. It emits a token as soon as that many symbols follow it, so even a single
word of any length is encoded with constant memory. Words end at white space,
which no token spans; frequent words are looked up instead of encoded again.

:class:`Decoder` is the way back, one token at a time: to the token strings, or to
text, holding only the bytes of an unfinished character.
"""

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from papertrail.llm import storage
from papertrail.llm import words as W

KNOWN_WORDS = 250_000
_NONE = 1 << 30
_CHUNK = 1024
_SHORT = 64
# White space to the tokenizer: what str.split() takes for it, but for the four separators.
_KEPT = "\x1c\x1d\x1e\x1f"
_BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE = regex.compile(f"[{_BLANKS}]+")


def split_words(texts: list[str]) -> list[list[str]]:
    """Each text's runs between white space, which no token spans."""
    return [[w for w in _WHITE.split(t) if w] if any(c in t for c in _KEPT) else t.split() for t in texts]


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PairRanks:
    """Merge ranks by pair of token IDs, looked up for many pairs at once.

    A pair stands in the first of a few hash tables where its slot is free.
    """

    SLOTS = 1 << 18

    def __init__(self, rank: dict[int, int]):
        keys, ranks = np.array(list(rank), np.int64), np.array(list(rank.values()), np.int64)
        self.tables = []
        while len(keys):
            slot, held, value = self._slots(keys, len(self.tables)), np.full(self.SLOTS, -1), np.full(self.SLOTS, _NONE)
            held[slot], value[slot] = keys, ranks
            self.tables.append((held, value))
            left = held[slot] != keys
            keys, ranks = keys[left], ranks[left]

    def _slots(self, keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * (0x9E3779B1 + 2 * table) >> 12) % self.SLOTS

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 20 | right
        out = np.full(len(keys), _NONE)
        for i, (held, value) in enumerate(self.tables):
            slot = self._slots(keys, i)
            found = held[slot] == keys
            out[found] = value[slot[found]]
        return out


class Transducer:
    """Encodes text as the tokenizer file at ``path`` says, without truncation, padding or added tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"] or ""
        alphabet = byte_alphabet()
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.end = end
        self.inner = [vocab[alphabet[b]] for b in range(256)]
        self.last = [vocab[alphabet[b] + end] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._marks = {s[0] for s in self.special}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {vocab[a] << 20 | vocab[b]: r for r, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.lookahead = self._sufficient_lookahead([(vocab[a], vocab[b]) for a, b in merges])
        self._words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|\n|[^\n\p{L}\p{N}]+")
        self._pairs = PairRanks(self.rank)
        self._merged = np.array(self.merged)
        self._inner, self._last = np.array(self.inner), np.array(self.last)
        self._decimal = [str(i) for i in range(max(self.tokens) + 1)]
        self.known: dict[str, str] = {}

    def _sufficient_lookahead(self, merges: list[tuple[int, int]]) -> int:
        """Symbols after a token that can still decide whether it stands.

        A merge of ``a`` and ``b`` depends on what forms ``b``, and on every earlier
        merge that would take ``b`` for a token to its right, thus on that token.
        """
        size = dict.fromkeys([*self.inner, *self.last], 1)
        needs: dict[int, int] = {}
        taken: dict[int, int] = {}
        for (a, b), new in zip(merges, self.merged, strict=True):
            needs[new] = max(needs.get(new, 0), needs.get(b, 0), taken.get(b, 0))
            size[new] = size[a] + size[b]
            taken[a] = max(taken.get(a, 0), size[b] + needs.get(b, 0))
        return max([1, *needs.values(), *taken.values()])

    def _merge(self, ids: list[int]) -> list[int]:
        """All merges in order of rank, the leftmost first."""
        rank, merged = self.rank.get, self.merged
        ranks = [rank(a << 20 | b, _NONE) for a, b in zip(ids, ids[1:], strict=False)]
        while ranks:
            r = min(ranks)
            if r == _NONE:
                break
            i = ranks.index(r)
            new = ids[i] = merged[r]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] << 20 | new, _NONE)
            if i < len(ranks):
                ranks[i] = rank(new << 20 | ids[i + 1], _NONE)
        return ids

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word's symbols, each emitted once no later symbol can change it."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= _CHUNK + self.lookahead:
                at = 0
                for token in self._merge(held.copy()):
                    size = self._symbols(token)
                    if at + size > len(held) - self.lookahead:
                        break
                    yield token
                    at += size
                held = held[at:]
        yield from self._merge(held)

    def _symbols(self, token: int) -> int:
        return len(self.tokens[token].removesuffix(self.end)) if self.end else len(self.tokens[token])

    def _merge_many(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many short words, and the number of tokens before each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self._inner[data]
        ids[np.cumsum(sizes) - 1] = self._last[data[np.cumsum(sizes) - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(ids), _NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._pairs(ids[inside], ids[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            least = np.minimum.reduceat(ranks, first)
            length = np.diff(np.append(first, len(ids)))
            if (least == _NONE).any():
                still = np.repeat(least == _NONE, length)
                done.append((ids[still], owner[still]))
                ids, owner, ranks = ids[~still], owner[~still], ranks[~still]
                length, least = length[least != _NONE], least[least != _NONE]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == np.repeat(least, length))
            at = at[np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))]
            ids[at] = self._merged[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            at -= np.arange(len(at))
            for i in (at - 1, at):
                i = i[(i >= 0) & (i + 1 < len(ids))]
                same = owner[i] == owner[i + 1]
                ranks[i] = _NONE
                i = i[same]
                ranks[i] = self._pairs(ids[i], ids[i + 1])
            ranks[-1] = _NONE
        owner = np.concatenate([o for _, o in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([i for i, _ in done])[order], np.searchsorted(owner[order], np.arange(len(words) + 1))

    def _pieces(self, text: str) -> list[bytes]:
        """The parts that merges never leave, of normalised text; line feeds stay as parts of their own."""
        text = unicodedata.normalize("NFC", text)
        text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        return [p.encode("utf-8", "surrogatepass") for p in self._words.findall(text)]

    def _encode_word(self, word: str) -> str:
        """One word of any length, which may hold special tokens."""
        out: list[int] = []
        for part in self._special.split(word) if self._special else [word]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for p in self._pieces(part):
                out += self.stream(self.last[b] if i == len(p) else self.inner[b] for i, b in enumerate(p, 1))
        return " ".join(map(str, out))

    def _learn(self, words: list[str]) -> None:
        """Adds the encodings of words, which hold no white space, to the known ones."""
        plain = [w for w in words if len(w) <= _SHORT and self._marks.isdisjoint(w)]
        if len(plain) < len(words):
            self.known.update((w, self._encode_word(w)) for w in set(words).difference(plain))
        if not plain:
            return
        pieces = self._pieces("\n".join(plain))
        tokens, first = self._merge_many(pieces)
        breaks = first[np.flatnonzero(np.fromiter((p == b"\n" for p in pieces), bool, len(pieces)))]
        names = [self._decimal[i] for i in tokens.tolist()]
        starts, ends = [0, *(breaks + 1).tolist()], [*breaks.tolist(), len(names)]
        self.known.update((w, " ".join(names[a:b])) for w, a, b in zip(plain, starts, ends, strict=True))

    def encode(self, texts: list[str]) -> list[str]:
        """For each text its decimal token IDs with a blank between them."""
        split = split_words(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        return [" ".join(map(self.known.__getitem__, words)) for words in split]


class Decoder:
    """Token IDs back to token strings or to text, one token at a time."""

    def __init__(self, transducer: Transducer):
        alphabet = {c: b for b, c in byte_alphabet().items()}
        self.tokens, end = transducer.tokens, transducer.end
        special = set(transducer.special.values())
        self.bytes = {
            i: t.encode() if i in special
            else bytes(alphabet[c] for c in t.removesuffix(end)) + (b" " if end and t.endswith(end) else b"")
            for i, t in self.tokens.items()
        }
        self._strings = {str(i): t for i, t in self.tokens.items()}

    def strings(self, ids: str) -> str:
        """The token strings with a blank between them, as a vocabulary without a decoder is written out."""
        return " ".join(map(self._strings.__getitem__, ids.split()))

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as far as each token completes it; word ends become blanks."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            if part := state.decode(self.bytes[i]):
                yield part
        if part := state.decode(b"", True):
            yield part


def transcode(documents: DataFrame, tokenizer: str, as_text: bool = False) -> DataFrame:
    """Encodes every text and decodes the result: ``doc_id, n_tokens, ids, decoded``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a tokenizer file that the calling process can read;
    Spark hands it to the executors. ``ids`` holds decimal IDs with a blank between
    them, ``decoded`` the token strings likewise, or with ``as_text`` the text that the
    tokens stand for, with a blank after each word. Null and empty texts, and those
    of white space only, have no tokens and two empty strings. Repeated rows are
    encoded each.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(SparkFiles.get(name))
        decoder = Decoder(transducer)

        def decoded(ids: str) -> str:
            return "".join(decoder.text(map(int, ids.split()))) if as_text else decoder.strings(ids)

        for batch in batches:
            for piece in W.pieces(batch, max_bytes=1 << 20):
                ids = transducer.encode([t or "" for t in piece["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["doc_id"],
                        pa.array([i.count(" ") + 1 if i else 0 for i in ids], pa.int64()),
                        pa.array(ids, pa.string()),
                        pa.array([decoded(i) for i in ids], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return storage.texts(documents).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids string, decoded string")
