"""Encoding texts with a word-end BPE vocabulary: a transducer holds the frequent words, all others are merged.

The vocabulary is a file of the ``tokenizers`` library that lower-cases, splits words from numbers and symbols, and marks
the last piece of each word.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

FREQUENT, LONGEST = 100_000, 32  # words of the transducer, and their bytes at most
LONG_WORD = 200  # bytes from which a heap pays off in merging
SLICE = 1 << 18  # characters handled at once, and tokens
TOGETHER = 16  # slices whose counts a task adds up before it hands them over
PIECES = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"  # the split that ``split_words`` makes
SPACE, OTHER, LETTER, NUMBER, UNSURE = 0, 1, 2, 3, 4
MARK = 0xD800  # first of the characters that stand for special tokens; no text can hold these
WORD_END = "</w>"


class Rules:
    """What a vocabulary file says, in a form that can be sent to tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.source = f.read()
        told = json.loads(self.source)
        model, split = told["model"], told["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or split["pattern"] != {"Regex": PIECES}:
            raise ValueError(f"{path} is not a word-end BPE vocabulary")
        ids = model["vocab"]
        # Bytes are written as characters: printable ones as themselves, the others as those from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self.inner, self.last = ([ids[byte[b] + end] for b in range(256)] for end in ("", WORD_END))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # Two neighbours (as one number) to the rule that joins them: its rank, and below that the piece it makes.
        self.merges = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        tokens = {i: t for t, i in (ids | self.special).items()}
        self.tokens = [tokens.get(i) for i in range(max(tokens) + 1)]
        self.kinds = self._kinds()

    def _kinds(self) -> np.ndarray:
        """The kind of every character as the library sees it, and whether Python may not know it."""
        numbers = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
        every = "".join(map(chr, numbers))
        kinds = np.full(0x110000, NUMBER, np.uint8)  # marks of special tokens stand alone, like digits
        kinds[numbers] = OTHER
        for pattern, kind in ((r"\s", SPACE), (r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
            marked = normalizers.Replace(Regex(pattern), "\0").normalize_str(every)
            same = np.frombuffer(marked.encode("utf-32-le"), np.uint32) == 0
            same[0] = False
            kinds[np.array(numbers)[same]] = kind
        # Characters that are newer than Python's tables: texts with one are lower-cased by the library.
        kinds[[n for n in numbers if unicodedata.category(chr(n)) == "Cn"]] |= UNSURE
        return kinds


def _lower(text: str) -> str:
    """As the library does it: letter by letter, so a sigma has one lower case wherever it stands."""
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


def split_words(texts: pa.Array, rules: Rules) -> Iterator[tuple[np.ndarray, pa.BinaryArray]]:
    """For runs of texts: where each text's words begin, and the end, and the words in lower case as UTF-8."""
    marks = {t: chr(MARK + n) for n, t in enumerate(rules.special)}
    special = re.compile("|".join(map(re.escape, sorted(marks, key=len, reverse=True))) or "(?!)")
    library = None  # rarely needed
    waiting, size = [], 0
    for n in range(len(texts)):
        text = texts[n].as_py() or ""
        text = special.sub(lambda m: marks[m[0]], text)
        plain = text.lower() if text.isascii() else _lower(text)
        if not text.isascii() and (rules.kinds[_characters(plain)] & UNSURE).any():
            library = library or Tokenizer.from_str(rules.source).normalizer
            plain = "".join(p if p in marks.values() else library.normalize_str(p) for p in re.split("([\ud800-\udfff])", text))
        waiting.append(plain)
        size += len(plain)
        if size >= SLICE:
            yield _split(waiting, rules.kinds)
            waiting, size = [], 0
    if waiting:
        yield _split(waiting, rules.kinds)


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _split(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
    joined = "".join(texts)
    chars = _characters(joined)
    kind = kinds[chars] & 3
    bounds = np.cumsum([0, *map(len, texts)])
    begins = np.ones(len(chars) + 1, bool)
    begins[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    begins[bounds] = True
    # A lone apostrophe takes the endings s, t, m, d, re, ve and ll along, and the other letters start a new word.
    lone = np.flatnonzero((chars == ord("'")) & begins[:-1] & begins[1:])
    lone = lone[~np.isin(lone + 1, bounds)]
    first, second = chars[lone + 1], np.append(chars, 0)[lone + 2]
    second = np.where(begins[lone + 2], 0, second)
    two = np.isin(first << 8 | second, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    taken = np.where(two, 2, np.isin(first, [ord(c) for c in "stmd"]))
    begins[lone[taken > 0] + 1] = False
    begins[(lone + 1 + taken)[taken > 0]] = True
    word = kind != SPACE
    start = np.flatnonzero(begins[:-1] & word)
    # Without the space between them, words follow one another.
    width = np.where(word, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF).astype(np.int64), 0)
    ends = np.cumsum(width)
    offsets = np.append(ends[start] - width[start], ends[-1:]).astype(np.int32) if len(start) else np.zeros(1, np.int32)
    letters = chars[word].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
    words = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters)])
    return np.searchsorted(start, bounds), words


def merge_word(word: bytes, rules: Rules) -> list[int]:
    """The word's pieces: of all neighbours that the vocabulary joins, the earliest rule goes first, from the left."""
    ids = [*(rules.inner[b] for b in word[:-1]), rules.last[word[-1]]]
    if len(ids) > LONG_WORD:
        return _merge_long(ids, rules.merges)
    join, none = rules.merges.get, 1 << 62
    open_ = [join(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
    while open_ and (first := min(open_)) < none:
        i = open_.index(first)
        ids[i:i + 2] = [first & 0xFFFFFFFF]
        del open_[i]
        if i:
            open_[i - 1] = join(ids[i - 1] << 32 | ids[i], none)
        if i < len(open_):
            open_[i] = join(ids[i] << 32 | ids[i + 1], none)
    return ids


def _merge_long(ids: list[int], merges: dict[int, int]) -> list[int]:
    """The same for words of any length, with the open neighbours on a heap."""
    after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
    open_ = [(merges[a << 32 | b], i, a << 32 | b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if a << 32 | b in merges]
    heapify(open_)
    while open_:
        rule, i, pair = heappop(open_)
        j = after[i]
        if ids[i] < 0 or j < 0 or ids[i] << 32 | ids[j] != pair:
            continue  # one of the two has been joined to another piece
        ids[i], ids[j], after[i] = rule & 0xFFFFFFFF, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y >= 0 and (pair := ids[x] << 32 | ids[y]) in merges:
                heappush(open_, (merges[pair], x, pair))
    return [i for i in ids if i >= 0]


def compile_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The minimal acyclic transducer of distinct words in byte order: it leads each word to its place in the list.

    Gives arcs (state x column), the column of every byte, which states end a word, and the first state. An arc holds
    the next state and the words that are passed by taking it; their sum over a word's arcs is the word's place. Words
    share their endings as well as their beginnings, for equal states are kept once. State 0 leads nowhere.
    """
    states: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]  # the last word's states, still open
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            (ends,), arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], states.setdefault((ends, tuple(arcs)), len(states) + 1)))

    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common)
        path += [([False], []) for _ in word[common:]]
        path[-1][0][0] = True
        last = word
    close(0)
    first = states.setdefault((path[0][0][0], tuple(path[0][1])), len(states) + 1)

    used = sorted({b for word in words for b in word})
    column = np.zeros(256, np.int64)  # column 0 is that of bytes in no word
    column[used] = np.arange(1, len(used) + 1)
    table, final, size = np.zeros((len(states) + 1, len(used) + 1), np.int64), np.zeros(len(states) + 1, bool), [0]
    for (ends, arcs), state in states.items():  # a state comes after those that it leads to
        passed = int(ends)
        for byte, to in arcs:
            table[state, column[byte]] = to << 32 | passed
            passed += size[to]
        size.append(passed)
        final[state] = ends
    return table, column, final, first


class Lexicon:
    """The transducer of the frequent words and their ids, in one file that every process of a machine maps."""

    @staticmethod
    def write(words: list[bytes], rules: Rules, path: str) -> None:
        table, column, final, first = compile_words(words)
        columns = {"arcs": table.ravel(), "shape": np.array([*table.shape, first]), "column": column, "final": final,
                   "ids": pa.array([merge_word(w, rules) for w in words], pa.list_(pa.int32()))}
        row = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for k, v in columns.items()}
        with pa.OSFile(path, "wb") as f, pa.ipc.new_file(f, pa.table(row).schema) as out:
            out.write_table(pa.table(row))

    def __init__(self, path: str):
        row = pa.ipc.open_file(pa.memory_map(path)).read_all()
        values = {name: row[name].chunk(0).values for name in row.column_names}
        states, columns, self.first = np.asarray(values["shape"]).tolist()
        self.arcs = np.asarray(values["arcs"]).reshape(states, columns)
        self.column, self.final, self.ids = np.asarray(values["column"]), np.array(values["final"]), values["ids"]

    def find(self, words: pa.BinaryArray) -> np.ndarray:
        """The place of each word, or -1. All words take their next step together, long ones for longer."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1].astype(np.int64)
        length = np.diff(offsets)
        data = self.column[np.frombuffer(words.buffers()[2], np.uint8)]
        order = np.argsort(-np.minimum(length, LONGEST + 1).astype(np.int16), kind="stable")
        start, going = offsets[:-1][order], np.searchsorted(-np.minimum(length[order], LONGEST + 1), -np.arange(LONGEST + 1), "left")
        state, place = np.full(len(order), self.first), np.zeros(len(order), np.int64)
        for t, n in enumerate(going[:-1].tolist()):
            arc = self.arcs[state[:n], data[start[:n] + t]]
            state[:n], place[:n] = arc >> 32, place[:n] + (arc & 0xFFFFFFFF)
        place[~self.final[state]] = -1
        place[:going[-1]] = -1
        out = np.empty(len(order), np.int64)
        out[order] = place
        return out


def count_words(texts: DataFrame, rules: Rules) -> DataFrame:
    """All words of a table with the one column of texts, and how often they occur."""
    def added(found: list[pa.StructArray]) -> list[pa.RecordBatch]:
        t = pa.table({"word": pa.chunked_array([c.field("values") for c in found], pa.binary()),
                      "n": pa.chunked_array([c.field("counts") for c in found], pa.int64())})
        return t.group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, words in split_words(batch.column(0), rules):
                found.append(words.value_counts())
                if len(found) == TOGETHER:
                    yield from added(found)
                    found = []
            yield from added(found)

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[bytes]:
    """The most frequent words, ``most`` of them at most: words of similar counts are taken together or not at all."""
    counts = counts.where((F.col("n") > 1) & (F.length("word") <= LONGEST)).withColumn("level", F.floor(8 * F.log2("n"))).checkpoint()
    least, total = 0, 0
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > most:
            least = level + 1
            break
    return [bytes(r["word"]) for r in counts.where(F.col("level") >= least).select("word").collect()]


def _share_file(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Put a file into a shared folder and have Spark hand it to every executor, also to later ones. Gives its name."""
    name = f"lexicon-{uuid.uuid4().hex}.arrow"
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    with tempfile.TemporaryDirectory() as own:
        write(f"{own}/{name}")
        source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"file://{own}/{name}")
        to.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).copyFromLocalFile(source, to)
    spark.sparkContext.addFile(to.toString())
    return name


def encode_texts(docs: DataFrame, vocabulary: str, folder: str, text: str = "text", out: str = "token_ids",
                 frequent: int = FREQUENT) -> DataFrame:
    """Add ``out``, the token ids of every whole text under the vocabulary file. Special tokens are added nowhere, but
    recognised where a text holds them.

    Spark counts the words of all texts. The ``frequent`` most frequent ones are merged once and compiled into a
    transducer, which tasks map from a file under ``folder``, a folder that all executors share; they merge other words
    as they meet them. Null and empty texts have no ids. Rows are handled one by one, so ties, repeated rows and other
    columns have no effect; an existing column ``out`` is replaced.
    """
    spark, rules = docs.sparkSession, Rules(vocabulary)
    special = {chr(MARK + n).encode("utf-8", "surrogatepass"): i for n, i in enumerate(rules.special.values())}
    words = sorted(set(frequent_words(count_words(docs.select(text), rules), frequent)) - set(special))
    name = _share_file(spark, folder, lambda path: Lexicon.write(words, rules, path))
    shared = spark.sparkContext.broadcast(rules)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, rules = Lexicon(SparkFiles.get(name)), shared.value
        for texts in batches:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for first, words in split_words(texts, rules):
                place = lexicon.find(words)
                unseen = words.filter(pa.array(place < 0)).dictionary_encode()
                merged = [[special[w]] if w in special else merge_word(w, rules) for w in unseen.dictionary.to_pylist()]
                place[place < 0] = np.asarray(unseen.indices) + len(lexicon.ids)
                ids = pa.concat_arrays([lexicon.ids, pa.array(merged, pa.list_(pa.int32()))]).take(pa.array(place))
                parts.append(pa.ListArray.from_arrays(ids.offsets.take(pa.array(first)), ids.values))
            yield pa.concat_arrays(parts)

    return docs.withColumn(out, encode(F.col(text)))


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The texts of token ids: their pieces as the vocabulary spells them, with spaces between. Unknown ids are left
    out; null gives null."""
    tokens = pa.array(Rules(vocabulary).tokens, pa.string())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        offsets, parts, at = np.asarray(lists.offsets), [pa.array([], pa.string())], 0
        while at < len(lists):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1)
            flat = lists.values.slice(offsets[at], offsets[to] - offsets[at])
            known = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), False)
            before = np.append(0, np.cumsum(known))[offsets[at:to + 1] - offsets[at]]
            pieces = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), tokens.take(flat.filter(known)))
            parts.append(pc.if_else(lists.slice(at, to - at).is_valid(), pc.binary_join(pieces, " "), None))
            at = to
        return pa.concat_arrays(parts)

    return decode(ids)
