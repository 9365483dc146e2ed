"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by pattern. Masking them isn't enough where other words of the same
documents point to the same person: a term that the corpus mentions with one address, and hardly
elsewhere, discloses the address. How much it discloses is the pointwise mutual information of term and
value, as a share of all the information in the value. Terms that exceed the threshold are
masked too, in every document: those with digits are generalised to a number, others are removed.

Everything is counted in documents, over the whole corpus. Tasks count before they send anything, so
the shuffles carry distinct terms and not every word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from transitlab.llm.tables import quoted, written

#: The kinds that are found by pattern, in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"
WORD = re.compile(r"[^\W_]+")
#: Bits of the map of values to look for terms with.
MAP_BITS = 22
#: Counts that a task holds before it sends them on.
HELD = 500_000
#: Common terms that tasks skip at once, and disclosing terms that they look up at once.
COMMON, LOOKED_UP = 100_000, 4_000_000

# The first two take a whole run of characters at once, and match only if it goes on as it must;
# trying every place within a run would find the same but take quadratic time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def find_values(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every address and number, by start and kind."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def _value(text: str, kind: str) -> str:
    """One spelling for each value."""
    return f"{kind}:{text.lower() if kind == 'email' else text if kind == 'ip' else _digits(text)}"


def _contexts(text: str, reach: int = 8) -> dict[str, int]:
    """The values in the text, each with a number for the words around its first place."""
    found = {}
    for start, end, kind in find_values(text):
        value = _value(text[start:end], kind)
        if value not in found:
            # enough of the text for that many words of usual length
            near = WORD.findall(text[max(0, start - 40 * reach) : start])[-reach:] + WORD.findall(text[end : end + 40 * reach])[:reach]
            found[value] = xxhash.xxh64_intdigest(" ".join(near).lower()) >> 1
    return found


def _terms(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def _hash(term: str) -> int:
    """The hash that Spark's ``xxhash64`` gives, as an unsigned number."""
    return xxhash.xxh64_intdigest(term, 42)


def _map_texts(docs: DataFrame, read, schema: T.StructType) -> DataFrame:
    """Rows that ``read(*values)`` yields for every row of ``docs``."""
    returned = to_arrow_schema(schema)

    def over(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [row for values in zip(*(c.to_pylist() for c in part.columns)) for row in read(*values)]
            yield _batch(rows, returned)

    return docs.mapInArrow(over, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _count_in_tasks(texts: DataFrame, read, schema: T.StructType) -> DataFrame:
    """How often ``read(text)`` yields each tuple, counted within tasks: the tuple and ``n``, to be summed up.

    A task holds ``HELD`` counts; then it sends them and starts anew.
    """
    schema = T.StructType([*schema]).add("n", "long")
    returned = to_arrow_schema(schema)

    def over(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple] = Counter()
        for part in parts:
            for text in part["text"]:
                counts.update(read(text.as_py() or ""))
                if len(counts) > HELD:
                    yield _batch([(*key, n) for key, n in counts.items()], returned)
                    counts.clear()
        yield _batch([(*key, n) for key, n in counts.items()], returned)

    return texts.select("text").mapInArrow(over, schema)



def _value_map(values: DataFrame) -> np.ndarray:
    """A map of fixed size that marks the hashes of all values, and maybe of a few others."""
    place = F.xxhash64("value").bitwiseAND(F.lit(2**MAP_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    marks = np.zeros(2 ** (MAP_BITS - 6), np.int64)
    for row in values.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        marks[row.word] = row.bits
    return np.unpackbits(marks.view(np.uint8), bitorder="little").astype(bool)


def disclosing_terms(texts: DataFrame, threshold: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """The terms that disclose a value: ``value``, ``term``.

    ``texts`` has ``text``. A term discloses a value if documents that hold both do so in at least
    ``least_contexts`` different contexts, and the mutual information of term and value is at least
    ``threshold`` of the value's information. A context is the words around the value, so copies of a
    document or passage are one piece of evidence.

    With V of N documents holding a value, such a term is in at most N^(1-threshold) * V^threshold
    documents. Terms too common for any value are therefore skipped before they are paired.
    """
    spark = texts.sparkSession
    seen = _map_texts(texts.select("text"), lambda text: _contexts(text or "").items(), T.StructType().add("value", "string").add("context", "long"))
    values = written(seen.groupBy("value", "context").agg(F.count("*").alias("n")), "value-contexts").groupBy("value")
    values = values.agg(F.count("*").alias("contexts"), F.sum("n").alias("with_value")).where(F.col("contexts") >= least_contexts)
    values = written(values, "known-values")
    most = values.agg(F.max("with_value")).first()[0]
    if most is None:
        return values.select("value", F.lit("").alias("term"))

    terms = _count_in_tasks(texts, lambda text: [(h - (h >> 63 << 64),) for h in map(_hash, _terms(text))], T.StructType().add("hash", "long"))
    terms = written(terms.groupBy("hash").agg(F.sum("n").alias("with_term")), "term-counts")
    total = texts.count()
    too_common = terms.where(F.col("with_term") > total ** (1 - threshold) * most**threshold * (1 + 1e-9))
    skipped = too_common.orderBy(F.desc("with_term")).limit(COMMON).select("hash").toArrow()["hash"].to_numpy()
    sent = spark.sparkContext.broadcast((_value_map(values), frozenset(skipped.view(np.uint64).tolist())))

    def paired(text: str) -> Iterator[tuple[str, int, str]]:
        marks, common = sent.value
        own = [(v, c) for v, c in _contexts(text).items() if marks[_hash(v) & (2**MAP_BITS - 1)]]
        if own:
            rare = [term for term in _terms(text) if _hash(term) not in common]
            yield from ((value, context, term) for value, context in own for term in rare)

    pairs = _count_in_tasks(texts, paired, T.StructType().add("value", "string").add("context", "long").add("term", "string"))
    pairs = pairs.groupBy("value", "term", "context").agg(F.sum("n").alias("n")).groupBy("value", "term")
    pairs = pairs.agg(F.count("*").alias("contexts"), F.sum("n").alias("together")).where(F.col("contexts") >= least_contexts)
    information = -F.log(F.col("with_value") / total)
    mutual = F.log(F.col("together") * total / (F.col("with_value") * F.col("with_term")))
    known = pairs.drop("contexts").join(values, "value").join(terms, F.xxhash64("term") == F.col("hash"))
    return known.where(mutual >= threshold * information - 1e-9).select("value", "term")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **disclosure) -> DataFrame:
    """Every document row with its personal data: ``id``, ``text``, ``spans`` (kind, start, stop).

    Spans are in code points, by start and then in the order of ``KINDS``; disclosing terms are of
    kind "term" and don't overlap the others. They are marked wherever they stand, also in documents
    without the value. Null and empty texts have none. ``disclosure`` goes to ``disclosing_terms``;
    other columns are ignored. Every executor gets up to ``LOOKED_UP`` of the terms' hashes at a time, of
    8 bytes each; more terms take more passes over the texts.
    """
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    span = T.StructType().add("kind", "string").add("start", "integer").add("stop", "integer")
    schema = T.StructType([*texts.schema]).add("spans", T.ArrayType(span))
    terms = written(disclosing_terms(texts, **disclosure).select(F.xxhash64("term").alias("hash")).distinct(), "disclosing-terms")
    passes = max(1, -(-terms.count() // LOOKED_UP))
    found = texts
    for i in range(passes):
        known = terms.where(F.pmod("hash", F.lit(passes)) == i).toArrow()["hash"].to_numpy()
        found = _marked(written(found, "marked-texts") if i else found, known, schema)
    return found


def _marked(texts: DataFrame, terms: np.ndarray, schema: T.StructType) -> DataFrame:
    """``texts`` with spans of the terms with these hashes, beside those of earlier passes or of all values."""
    sent = texts.sparkSession.sparkContext.broadcast(np.sort(terms.view(np.uint64)))

    def disclosing(text: str) -> set[str]:
        words, known = [*set(WORD.findall(text))], sent.value
        if not words or not len(known):
            return set()
        hashes = np.fromiter((_hash(w.lower()) for w in words), np.uint64, len(words))
        places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return {words[i] for i in np.flatnonzero(known[places] == hashes)}

    def read(i, text: str | None, spans: list[dict] | None = None) -> Iterator[tuple]:
        if spans is None:
            spans = [{"kind": kind, "start": start, "stop": stop} for start, stop, kind in find_values(text or "")]
        if own := disclosing(text or ""):
            terms, at = [], 0
            for word in WORD.finditer(text or ""):
                while at < len(spans) and spans[at]["stop"] <= word.start():
                    at += 1
                if word[0] in own and not (at < len(spans) and spans[at]["start"] < word.end()):
                    terms.append({"kind": TERM, "start": word.start(), "stop": word.end()})
            spans = sorted(spans + terms, key=lambda s: s["start"])
        yield i, text, spans

    return _map_texts(texts, read, schema)


def mask_personal_data(found: DataFrame) -> DataFrame:
    """``find_personal_data``'s rows with ``masked``, the text without personal data.

    A span becomes its kind in brackets; disclosing terms with digits become "[number]", and others
    are removed. Of overlapping spans the first counts, and covers what they cover together.
    """

    @F.udf("string")
    def masked(text: str | None, spans: list) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for kind, start, stop in spans:
            if start >= at:
                term = "[number]" if _DIGIT.search(text[start:stop]) else ""
                parts += [text[at:start], term if kind == TERM else f"[{kind}]"]
            at = max(at, stop)
        return "".join([*parts, text[at:]])

    return found.withColumn("masked", masked("text", "spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
