"""SentencePiece ids of whole texts, with each distinct word segmented once.

A SentencePiece model writes spaces as markers, and puts one before the text. Where none of its
pieces goes on past a word into the next marker, a text's ids are those of its marked words in a
row. A task therefore keeps a table of the distinct words it has met, segments each once with the
library, and joins their ids back by position. Common words make up nearly all of a corpus, so
hardly any text is segmented twice, and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from transitlab.llm.tables import quoted

MARKER = "▁"
#: A marked word: markers or spaces, which the library treats alike, and what follows them.
WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*+")
#: A table of words starts anew when it takes about so many bytes; the ids stay the same.
TABLE_BYTES = 64 * 2**20
#: What a word and its ids take besides their content.
ENTRY_BYTES = 300
BATCH_ROWS = 256


def words_stand_alone(model: SentencePieceProcessor) -> bool:
    """Whether words can be segmented apart: no piece crosses into a marker, and the library adds and keeps markers."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return not any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces) and model.normalize(" a  b ") == f"{MARKER * 2}a{MARKER * 2}b{MARKER}"


class WordTable(dict[str, list[int]]):
    """The ids of every distinct marked word met so far; a new one is segmented when it is looked up."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        self.bytes = 0

    def __missing__(self, word: str) -> list[int]:
        # the library puts a first marker back, except where nothing follows it
        ids = self.model.encode(word[1:]) if len(word) > 1 else self.model.encode("a ")[len(self.model.encode("a")) :]
        self[word] = ids
        self.bytes += ENTRY_BYTES + 4 * len(word) + 40 * len(ids)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text."""
        if self.bytes > TABLE_BYTES:
            self.clear()
            self.bytes = 0
        return list(chain.from_iterable(map(self.__getitem__, WORD.findall(" " + text)))) if text else []


@lru_cache(2)
def _model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _shared(spark: SparkSession, model_file: str) -> str:
    """The model's name, under which every executor has a copy."""
    spark.sparkContext.addFile(model_file)
    return model_file.rstrip("/").split("/")[-1]


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text in an array column, exactly as the library encodes it whole.

    With ``decoded_col``, the text that the library decodes from the ids is added too, which shows
    what a model changes. No ids for the begin or end are added. Null and empty texts have no ids and
    decode to an empty text. ``model_file`` may be on any storage that Spark reads. A model whose pieces cross
    words, or that changes spaces, is an error.
    """
    name = _shared(docs.sparkSession, model_file)
    if not words_stand_alone(_model(SparkFiles.get(name))):
        raise ValueError(f"{model_file} has pieces that cross words, or changes spaces")

    new = {ids_col: pa.list_(pa.int32())} | ({} if decoded_col is None else {decoded_col: pa.string()})
    kept = docs.select(*(F.col(quoted(c)) for c in docs.columns if c not in new), F.col(quoted(text_col)).cast("string").alias("_text"))
    schema = T.StructType([*kept.drop("_text").schema, *(T.StructField(c, from_arrow_type(t)) for c, t in new.items())])

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(SparkFiles.get(name))
        table = WordTable(model)
        for part in parts:
            # the ids take more room than the texts, so they go out in smaller batches
            for rows in (part.slice(at, BATCH_ROWS) for at in range(0, len(part), BATCH_ROWS)):
                ids = [table.encode(text.as_py()) for text in rows["_text"]]
                made = [ids] if decoded_col is None else [ids, [model.decode(own) for own in ids]]
                columns = rows.drop_columns("_text").columns + [pa.array(c, t) for c, t in zip(made, new.values())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return kept.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text that the library decodes from each array of ids; null for null."""
    name = _shared(docs.sparkSession, model_file)

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(SparkFiles.get(name))
        for part in parts:
            yield pd.Series([None if own is None else model.decode(own.tolist()) for own in part], dtype=object)

    return docs.withColumn(text_col, decode(F.col(quoted(ids_col))))
