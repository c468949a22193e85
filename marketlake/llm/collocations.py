"""Phrases whose words belong together, from counts of all word sequences of a corpus.

Counting runs in three passes over the texts: words, pairs, then sequences of three and four. A
phrase can only be as frequent as its parts, so each pass counts only what the last one leaves
possible; a bitmap of fixed size carries that to the tasks, and where it fills up, more is
counted but no result changes. Tasks count sorted sequences of word numbers; Spark sums the
counts. The frequent phrases are then divided by how they begin, and each such range is built
into a weighted acyclic automaton, which answers how often the parts of a phrase occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import RunFolder, read_table
from marketlake.llm.transducers import CountTransducer

LONGEST = 4
#: Cells of the bitmaps of frequent words and pairs; 8 MB each.
CELLS = 1 << 26
#: Tokens that a task counts together, and bytes of text split at once.
SHARD_TOKENS, SPLIT_BYTES = 4_000_000, 2_000_000
#: Phrases in one range of the automata.
RANGE_PHRASES = 50_000

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_BREAK, _NOTHING = 0, 1
COUNTS = "lang string, phrase string, n long"


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Numbers, np.ndarray]]:
    """Per language: its word numbers, and texts as arrays of them with a break between pieces."""
    open_shards: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}

    def split(lang: str, texts: list[bytes]) -> None:
        numbers, parts = open_shards.setdefault(lang, (_Numbers({b"\n": _BREAK, b"": _NOTHING}), []))
        words = b"\n".join([*texts, b""]).translate(_FOLD).replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        parts.append(found[found != _NOTHING])

    for batch in batches:
        waiting: dict[str, tuple[list[bytes], int]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            texts, size = waiting.get(lang, ([], 0))
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= SPLIT_BYTES:
                split(lang, texts)
                texts, size = [], 0
            waiting[lang] = texts, size
        for lang, (texts, _) in waiting.items():
            split(lang, texts)
        for lang, (numbers, parts) in list(open_shards.items()):
            if sum(map(len, parts)) >= SHARD_TOKENS:
                yield lang, numbers, np.concatenate(parts)
                del open_shards[lang]
    for lang, (numbers, parts) in open_shards.items():
        yield lang, numbers, np.concatenate(parts)


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(phrases), 100_000):
        part = phrases.slice(at, 100_000)
        columns = [pa.array([lang]).take(pa.array(np.zeros(len(part), np.int32))), part, pa.array(counts[at : at + 100_000], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and as phrase NULL of all words."""
    for lang, numbers, tokens in _shards(batches):
        counts = np.bincount(tokens, minlength=len(numbers))
        counts[[_BREAK, _NOTHING]] = 0
        yield from _rows(lang, pa.array([None], pa.string()), counts.sum(keepdims=True))
        held = np.flatnonzero(counts)
        yield from _rows(lang, pa.array(list(numbers), pa.string()).take(pa.array(held)), counts[held])


def word_codes(lang: str, words: Iterator[bytes]) -> np.ndarray:
    """A number below 2**32 for each word of a language."""
    begun = zlib.crc32(f"{lang} ".encode())
    return np.fromiter((zlib.crc32(w, begun) for w in words), np.int64)


def _is_set(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    cells = codes % CELLS
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def _pair_code(first: np.ndarray | Column, second: np.ndarray | Column) -> np.ndarray | Column:
    return first * 1_000_003 + second


def _frequent_pairs(numbers: _Numbers, lang: str, tokens: np.ndarray, words_set: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the shard's words, and where two frequent words follow each other in a piece."""
    codes = word_codes(lang, iter(numbers))
    frequent = _is_set(words_set, codes)
    frequent[[_BREAK, _NOTHING]] = False
    return codes, frequent[tokens[:-1]] & frequent[tokens[1:]]


def _count_pairs(frequent_words) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_set = np.frombuffer(frequent_words.value, np.uint8)
        for lang, numbers, tokens in _shards(batches):
            at = np.flatnonzero(_frequent_pairs(numbers, lang, tokens, words_set)[1])
            pairs, counts = np.unique(tokens[at].astype(np.int64) << 32 | tokens[at + 1], return_counts=True)
            words = pa.array(list(numbers), pa.string())
            parts = [words.take(pa.array(x)) for x in (pairs >> 32, pairs & 0xFFFFFFFF)]
            yield from _rows(lang, pc.binary_join_element_wise(*parts, " "), counts)

    return count


def _count_longer(frequent_words, frequent_pairs) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_set, pairs_set = (np.frombuffer(b.value, np.uint8) for b in (frequent_words, frequent_pairs))
        for lang, numbers, tokens in _shards(batches):
            codes, good = _frequent_pairs(numbers, lang, tokens, words_set)
            at = np.flatnonzero(good)
            good[at] = _is_set(pairs_set, _pair_code(codes[tokens[at]], codes[tokens[at + 1]]))
            at = np.flatnonzero(good)
            # Number the pairs, so that three and four words are two numbers.
            pairs, known = np.unique(tokens[at].astype(np.int64) << 32 | tokens[at + 1], return_inverse=True)
            number = np.zeros(len(tokens), np.int64)
            number[at] = known
            words = pa.array(list(numbers), pa.string())
            first, second = (words.take(pa.array(x)) for x in (pairs >> 32, pairs & 0xFFFFFFFF))
            texts = pc.binary_join_element_wise(first, second, " ")
            good = np.append(good, [False, False])
            three = np.flatnonzero(good[:-2] & good[1:-1])
            four = three[good[three + 2]]
            for starts, ends, endings in ((three, tokens, words), (four, number, texts)):
                sequences, counts = np.unique(number[starts] << 32 | ends[starts + 2], return_counts=True)
                parts = texts.take(pa.array(sequences >> 32)), endings.take(pa.array(sequences & 0xFFFFFFFF))
                yield from _rows(lang, pc.binary_join_element_wise(*parts, " "), counts)

    return count


def _bitmap(codes: DataFrame):
    """A broadcast bitmap with the cells of ``codes(code)`` set. Its size is the same for any corpus."""
    cell = F.pmod("code", F.lit(CELLS)) + 1
    blocks = (
        codes.select(F.bitmap_bucket_number(cell).alias("block"), F.bitmap_bit_position(cell).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bitmap = bytearray(CELLS // 8)
    for block, bits in blocks.collect():
        start = (block - 1) * len(bits)
        bitmap[start : start + len(bits)] = bits
    return codes.sparkSession.sparkContext.broadcast(bytes(bitmap))


def _code(lang: str, word: Column) -> Column:
    return F.crc32(F.concat(F.col(lang), F.lit(" "), word).cast("binary"))


def _look_up(phrases: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Compose each question with the automaton of its language in this range."""
    automata = {}
    for lang, own in phrases.groupby("lang"):
        automata[lang] = CountTransducer.build(sorted((tuple(p.split(" ")), n) for p, n in zip(own["phrase"], own["n"])))
    answers = asked[["lang", "phrase", "cut", "side"]].copy()
    answers["n"] = [automata[g].count(p.split(" ")) if g in automata else 0 for g, p in zip(asked["lang"], asked["part"])]
    return answers


def phrase_counts(docs: DataFrame, least: int, folder: RunFolder) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all sequences of up to four words found ``least`` times, and ``lang, n`` of all words.

    ``docs`` has ``lang`` and ``text``, neither NULL.
    """
    summed = lambda counts: counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = folder.write(summed(docs.mapInArrow(_count_words, COUNTS)).where(f"phrase IS NULL OR n >= {least}"), "words")
    totals, words = words.where("phrase IS NULL").select("lang", "n"), words.where("phrase IS NOT NULL")
    words_set = _bitmap(words.select(_code("lang", F.col("phrase")).alias("code")))
    pairs = folder.write(summed(docs.mapInArrow(_count_pairs(words_set), COUNTS)).where(F.col("n") >= least), "pairs")
    parts = F.split("phrase", " ")
    pairs_set = _bitmap(pairs.select(_pair_code(_code("lang", parts[0]), _code("lang", parts[1])).alias("code")))
    longer = docs.mapInArrow(_count_longer(words_set, pairs_set), COUNTS)
    longer = folder.write(summed(longer).where(F.col("n") >= least), "longer")
    return words.unionByName(pairs).unionByName(longer), totals


def collocations(
    docs: DataFrame, least: int = 30, covered_percent: int = 80, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of two to four words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words of the
    language; ``score`` is ``2000000 * a / (l + r)``, rounded down. Phrases found fewer than
    ``least`` times don't count, nor do those that a longer phrase covers in at least
    ``covered_percent`` of their places. Letters A to Z are lower-cased, punctuation and line ends
    break phrases. A NULL language is 'und', a NULL text empty; repeated rows count again. Texts
    of any length are read whole.
    """
    folder = RunFolder(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    phrases, totals = phrase_counts(texts, least, folder)
    words = F.split("phrase", " ")
    candidates = phrases.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    ranges = -(-phrases.count() // RANGE_PHRASES) or 1
    begins = lambda phrase: F.pmod(F.xxhash64("lang", F.substring_index(phrase, " ", 2)), F.lit(ranges))
    text = lambda start, length: f"array_join(slice(words, {start}, {length}), ' ')"
    cuts = candidates.select("lang", "phrase", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    asked = cuts.select(
        "lang", "phrase", "cut",
        F.expr(f"inline(array(struct('l' AS side, {text(1, 'cut')} AS part), struct('r' AS side, {text('cut + 1', 'size(words)')} AS part)))"),
    )
    answers = (
        phrases.groupBy(begins("phrase").alias("range"))
        .cogroup(asked.groupBy(begins("part").alias("range")))
        .applyInPandas(_look_up, "lang string, phrase string, cut int, side string, n long")
    )
    sides = answers.groupBy("lang", "phrase", "cut").agg(F.max(F.when(F.col("side") == "l", F.col("n"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("n"))).alias("r"))

    inside = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> "
        "transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    covers = candidates.where("size(words) > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("covers"))
    exact = "decimal(38,0)"
    scored = (
        candidates.drop("words")
        .join(covers, ["lang", "phrase"], "left")
        .where(f"covers IS NULL OR CAST(covers AS {exact}) * 100 < CAST(a AS {exact}) * {covered_percent}")
        .join(sides, ["lang", "phrase"])
        .withColumn("score", F.expr("CAST(2000000BD * CAST(a AS decimal(20,0)) div (CAST(l AS decimal(20,0)) + r) AS long)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.score", "weakest.l", "weakest.r")
    )
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of many small groups first, so that no task sorts all phrases of a language.
    shelf = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", shelf).orderBy(*best_first))).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long")
    return (
        some.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
