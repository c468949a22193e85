"""Token ids of documents as Parquet tables made for selective reads.

A token table holds one row per document in ascending id order: the document's id, its token
ids as a list column, and where they begin in the whole sequence. Ids repeat, so the token
column is dictionary-encoded; document ids and offsets rise, so they are delta-encoded. Row
groups are small and every page has index entries, so a read of some documents or of the
metadata columns touches little of the file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import RunFolder, read_table, with_row_key, ROW_KEY

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How the files are written; see the Parquet-Java options of the same names.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
}

#: Words whose ids a task remembers, and bytes of text that it encodes together.
REMEMBERED_WORDS, ENCODED_BYTES = 250_000, 4 << 20

_LETTER, _DIGIT, _SIGN = "A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԣ", "0-9", r"""!"#$%&()*+,./:;=>?@\[\\\]^_`{|}~\-"""
#: Words, numbers, signs and line ends that surely end where the match ends; else, what comes
#: before a single space.
_WORD = re.compile(
    rf" ?(?:[{_LETTER}]+(?![^{_DIGIT}{_SIGN}\n ])|[{_DIGIT}]+(?![^{_LETTER}{_SIGN}\n ])|[{_SIGN}]+(?![^{_LETTER}{_DIGIT}\n ]))"
    rf"|\n(?=[{_LETTER}{_DIGIT}{_SIGN}])|(?s:.)+?(?=(?<=\S) \S|\Z)"
)
_PLAIN = re.compile(rf" ?(?:[{_LETTER}]+|[{_DIGIT}]+|[{_SIGN}]+)|\n")

#: Stands for a space in a byte-level vocabulary; ASCII letters stand for themselves.
_SPACE = "Ġ"


class _Alphabet(dict):
    """The characters that stand for a character's bytes in a byte-level vocabulary."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordEncoder(dict):
    """Encodes texts word by word, each distinct word once.

    Byte-level BPE merges nothing across a single space between two words, nor across the borders
    of letters, digits and signs. So a text's ids are those of its words' parts, the first part of
    a word taking the space before it. Parts whose borders are plain to see go straight to the
    merges, others through the whole tokenizer. Texts with other white space around a space are
    encoded whole, as are all texts if the tokenizer is of another kind.

    The entries are the ids of words and parts, as little-endian 32-bit integers. Between blocks of
    texts only words that came more than once in a block stay.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge, self._alphabet = self._tokenizer.model.tokenize, _Alphabet()
        self._often: dict[str, bytes] = {}
        first = self._tokenizer.pre_tokenizer
        self._by_words = (
            isinstance(first, ByteLevel) and first.use_regex and not first.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(_WORD.match(t.content)[0] == t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        )

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, letters: str) -> bytes:
        return array("I", [token.id for token in self._merge(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            ids = self._merged(word.replace(" ", _SPACE))
        elif _PLAIN.fullmatch(word):
            ids = self._merged(word.translate(self._alphabet))
        else:
            parts = _WORD.findall(word)
            ids = self._whole(word) if len(parts) == 1 else b"".join(map(self.__getitem__, parts))
        self[word] = ids
        return ids

    def _keep(self, often: list[str]) -> None:
        if len(self._often) > REMEMBERED_WORDS:
            self._often = {}
        self._often.update(zip(often, map(self.__getitem__, often)))
        self.clear()
        self.update(self._often)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Each text's ids, then ``end_id``; there are no NULLs among the texts."""
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        begins = split.offsets.to_numpy() - split.offsets[0].as_py()
        first, last = begins[:-1], begins[1:] - 1

        # White space that touches a space: blank words but at the ends, words that begin or end with it.
        blank, leads, trails = np.zeros((3, len(words)), bool)
        for k in [k for k, (word, bare) in enumerate(zip(words, map(str.strip, words))) if len(word) != len(bare) or not word]:
            blank[k], leads[k], trails[k] = not words[k], words[k][:1].strip() == "", words[k][-1:].strip() == ""
        blank, leads, trails = blank[places], leads[places], trails[places]
        leads[first] = trails[last] = False
        leads[last[blank[last]]] = trails[first[blank[first]]] = False
        whole = np.logical_or.reduceat(leads | trails, first) if self._by_words else np.full(len(texts), True)

        # The first word of a text has no space before it; texts encoded whole stand in for their first word, alone.
        times = np.bincount(places[~np.repeat(whole, np.diff(begins))], minlength=len(words))
        spaced = [f" {word}" if n else "" for word, n in zip(words, times.tolist())]
        ids = list(map(self.__getitem__, spaced))
        self._keep([spaced[k] for k in np.flatnonzero(times > 1)])
        ids += [self._whole(text.as_py()) if odd else self[words[place]] for text, odd, place in zip(texts, whole, places[first])]
        ids += [b"", np.array([end_id], "<u4").tobytes()]
        places = np.where(np.repeat(whole, np.diff(begins)), len(ids) - 2, places)
        places[first] = len(words) + np.arange(len(texts))
        places = np.insert(places, begins[1:], len(ids) - 1)
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        table = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        del split, coded, words, spaced, ids
        sizes = np.add.reduceat(np.diff(bounds).astype(np.int32)[places], first + np.arange(len(texts)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), table.take(pa.array(places)).flatten())


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _tokenize(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // ENCODED_BYTES
            edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for at, to in zip(edges[:-1], edges[1:]):
                if at == to:
                    continue
                encoded = encoder.encode(texts[at:to], end_id)
                bounds = encoded.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[at:to],
                        pa.array(np.full(to - at, part), pa.int32()),
                        pa.array(offset + bounds[:-1], pa.int64()),
                        encoded,
                    ],
                    names=["doc_id", "part", "part_offset", "token_ids"],
                )
                offset += int(bounds[-1])
                # Python workers live on, and Arrow would keep each block's memory for them.
                del encoded, bounds
                pa.default_memory_pool().release_unused()

    return run


def write_token_table(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every document and write the token table to ``path``, which must not exist.

    Each document ends with ``end_id``; a NULL or empty text has that id alone. Rows with NULL
    ids come last, repeated ids one after the other by content. Other columns are not written.
    """
    narrow = with_row_key(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    order = [F.asc_nulls_last("doc_id"), *ROW_KEY]
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    (
        narrow.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            _tokenize(tokenizer_file, end_id), f"doc_id {id_type}, part int, part_offset long, token_ids array<int>"
        )
        .write.options(**LAYOUT)
        .parquet(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, token_ids``: a token table with each document's place in the sequence."""
    table = spark.read.parquet(path)
    # One small row per file.
    sizes = table.groupBy("part").agg(F.max(F.col("part_offset") + F.size("token_ids")).alias("part_size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    return table.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("part_offset")).alias("start"), "token_ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("token_ids")
        bounds = lists.offsets.to_numpy()
        values = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of what :func:`read_token_table` returns."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(_checksums, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token table of ``documents`` and return checksums of what its files hold."""
    path = f"{RunFolder(spark, 'tokens').root}/documents"
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_table(read_table(spark, folder, "documents"), path, tokenizer_file)
    return token_checksums(read_token_table(spark, path))
