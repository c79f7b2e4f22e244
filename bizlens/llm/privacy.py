"""Personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Hiding
them may not be enough: a term that hardly occurs without one of them still
tells whom a text is about.  The corpus shows how strongly a term does so.  The
information that term and entity share, as a part of the information in the
entity itself, is 1 where the term occurs with that entity only.  Both count as
occurring together anywhere in a text, and every distinct text counts once.
Terms beyond a threshold are generalised to a label, and those that fully reveal
an entity are removed, in all texts: where the entity is absent, they still name it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm import text_links
from bizlens.llm.common import free_name, text_key
from bizlens.llm.words import hash_words, text_slices, word_hashes
from bizlens.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WORD = re.compile(r"[^ \t\n\v\f\r]+")
NAME = re.compile(r"@?\w+(?:[-'’./:]\w+)*")  # names with hyphens, user names and numbers included
LEAST_TEXTS = 3  # texts, near copies counted once, in which a term must occur with an entity
MARKS = 1 << 23  # bits of the table that tells in passing which hashes may be among those looked for
SPAN = "struct<kind:string,start:int,end:int>"


def _at_most_255(digits: str) -> bool:
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def _passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * (1 + place % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ so that long runs of letters are read once."""
    last = 0
    for host in EMAIL_HOST.finditer(text):
        start = host.start()
        while start > last and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        if start < host.start():
            yield start, host.end()
            last = host.end()


def private_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind as in ``KINDS`` and then by start."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_at_most_255(x.lstrip("0")) for x in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def term(word: str) -> str:
    """The form in which words are compared: lower case, without marks around it."""
    return word.lower().strip(".,;:!?\"'()[]{}<>*#$%&|")


def _may_disclose(word: str) -> bool:
    return len(word) >= 3 and NAME.fullmatch(word) is not None


def _scan(texts: DataFrame) -> DataFrame:
    """Spans of each text and hashes of its entities; only texts that have some are kept as ``text``."""

    @F.pandas_udf(f"struct<spans:array<{SPAN}>,entities:array<long>>")
    def scan(batch: pd.Series) -> pd.DataFrame:
        spans = [private_spans(text) for text in batch]
        return pd.DataFrame({
            "spans": [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in found] for found in spans],
            "entities": [np.unique(hash_words([f"{kind} {text[a:b].lower()}" for kind, a, b in found]).view(np.int64)) if found else []
                         for text, found in zip(batch, spans, strict=True)],
        })

    return texts.withColumn("found", scan("text")).select(
        "id", "key", "found.spans", "found.entities", F.when(F.size("found.entities") > 0, F.col("text")).alias("text"))


def _without_entities(text: str, spans: list[dict]) -> str:
    """``text`` with each entity replaced by a mark that no name holds, so that its own parts do not count as terms."""
    out, at = [], 0
    for start, end in sorted((x["start"], x["end"]) for x in spans):
        out += [text[at:start], "\0"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _terms(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Hashes of the distinct words of each text that may disclose something."""
    open_texts = map(_without_entities, texts, spans)
    words = [sorted({word for word in map(term, WORD.findall(text)) if _may_disclose(word)}) for text in open_texts]
    return pd.Series([hash_words(x).view(np.int64) if x else [] for x in words], dtype=object)


def _marks(rows: DataFrame, hashed: Column) -> np.ndarray:
    """A table of bits, packed, in which the low bits of each hash are set; others may share them."""
    marks = np.zeros(MARKS, bool)
    marks[rows.select(_mark(hashed).alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    return np.packbits(marks)


def _mark(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(MARKS - 1).cast("long"))


def _is_marked(packed: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return (packed[marks >> 3] >> (7 - (marks & 7)).astype(np.uint8)) & 1 == 1


def _texts_with_term(texts: DataFrame) -> DataFrame:
    """(term, texts): in how many distinct texts each word of the corpus occurs.

    Only texts that may have copies are moved to count them once; the others stay where they are.
    """
    copied = _marks(texts.groupBy("key").count().filter("count > 1"), F.xxhash64("key"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_is_marked(copied, batch.column("mark").to_numpy())))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_is_marked(copied, batch.column("mark").to_numpy()))).select(["key", "text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, starts = word_hashes(batch.column("text"), term)
            row = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
            known, code = np.unique(hashes, return_inverse=True)
            once = np.unique(row * np.uint64(len(known)) + code.astype(np.uint64))
            seen = np.bincount((once % np.uint64(max(len(known), 1))).astype(np.int64), minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(seen)], ["term", "texts"])

    marked = texts.select("key", "text", _mark(F.xxhash64("key")).alias("mark"))
    counts = marked.mapInArrow(lambda batches: count(single(batches)), "term long, texts long").unionByName(
        marked.mapInArrow(repeated, "key binary, text string").dropDuplicates(["key"]).select("text").mapInArrow(count, "term long, texts long"))
    return counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, key, start, end, disclosure): where each of ``terms`` occurs, once for each distinct text."""
    wanted = _marks(terms, F.col("term"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, starts = word_hashes(batch.column("text"), term)
            hits = np.flatnonzero(_is_marked(wanted, (hashes & np.uint64(MARKS - 1)).astype(np.int64)))
            rows = np.searchsorted(starts, hits, side="right") - 1
            places = []
            for row in np.unique(rows):
                words = [m.span() for m in WORD.finditer(batch.column("text")[int(row)].as_py())]
                places += [words[hit - starts[row]] for hit in hits[rows == row]]
            start, end = zip(*places, strict=True) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows)), pa.array(hashes[hits].view(np.int64)), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                ["key", "term", "start", "end"])

    found = texts.select("key", "text").mapInArrow(find, "key binary, term long, start int, end int")
    return found.join(terms, "term").distinct()


def disclosing_terms(found: DataFrame, texts: DataFrame, threshold: float = 0.9) -> DataFrame | None:
    """(term, key, start, end, disclosure) of all terms that reveal an entity to ``threshold`` or more; None if there are none.

    All counts are of distinct texts.  A pair counts only if it occurs in several texts
    that are no near copies of each other, and in more than chance would bring together.
    Entities of exactly the same texts are revealed by the same terms, so one stands for
    all: a long list of addresses is not paired with every word beside it.
    """
    pairs = found.select("key", F.explode("entities").alias("entity")).distinct()
    repeated = pairs.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("key")).alias("its_texts")).filter(
        F.col("with_entity") >= LEAST_TEXTS)
    pairs = checkpointed(pairs.join(repeated.groupBy("with_entity", "its_texts").agg(F.min("entity").alias("entity")), "entity").drop("its_texts"))
    if pairs.isEmpty():
        return None
    total = found.select("key").distinct().count()
    known = checkpointed(found.filter("text IS NOT NULL").select("key", "text", "spans").join(pairs, "key", "left_semi").dropDuplicates(["key"]))
    classes = text_links.text_classes(known, "key").select("key", F.col("keep_key").alias("class"))
    together = known.select("key", F.explode(F.pandas_udf(_terms, "array<long>")("text", "spans")).alias("term")).join(pairs, "key").join(classes, "key").groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.countDistinct("class").alias("support"), F.first("with_entity").alias("with_entity"))
    by_chance = F.col("support") * F.log(F.lit(float(total)) / F.col("with_entity")) < math.log(total)
    together = together.filter((F.col("support") >= LEAST_TEXTS) & ~by_chance)
    own = F.log(F.lit(float(total)) / F.col("with_entity"))
    shared = F.log(F.lit(float(total)) * F.col("together") / (F.col("with_entity") * F.col("texts")))
    disclosure = F.when(own > 0, F.least(F.round(shared / own, 9), F.lit(1.0))).otherwise(0.0)
    terms = together.join(_texts_with_term(texts), "term").groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    terms = checkpointed(terms.filter(F.col("disclosure") >= threshold))
    return None if terms.isEmpty() else _places(texts, terms)


def _revealed(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> tuple[DataFrame, DataFrame | None]:
    """The spans of each row of ``docs``, and the disclosing terms of each distinct text, if there are any."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), text_key(F.col(text_col)).alias("key"))
    found = checkpointed(_scan(texts))
    terms = disclosing_terms(found, texts, threshold)
    if terms is not None:
        kind = F.when(F.col("disclosure") >= 1, "removed").otherwise("term")
        terms = checkpointed(terms.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(kind.alias("kind"), "start", "end"))).alias("terms")))
    return found.select("id", "key", "spans"), terms


def private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9) -> DataFrame:
    """(``id_col``, spans, terms) for every row: its personal data and the terms that disclose it.

    Both are arrays of (kind, start, end) in characters, the end exclusive.  The kinds of
    terms are ``removed`` for those that occur with one entity only and ``term`` for the
    others.  A null or empty text has none; repeated rows and rows without an id are
    treated alike.
    """
    found, terms = _revealed(docs, id_col, text_col, threshold)
    if terms is None:
        return found.select(F.col("id").alias(id_col), "spans", F.array().cast(f"array<{SPAN}>").alias("terms"))
    return found.join(terms, "key", "left").select(
        F.col("id").alias(id_col), "spans", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")).alias("terms"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def hide(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], "" if kind == "removed" else f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in ``text_col``; null texts stay null."""
    terms = _revealed(docs, id_col, text_col, threshold)[1]
    key, added = free_name(docs, "text_key"), free_name(docs, "terms")
    if terms is None:  # then no text has to be shuffled
        rows = docs.withColumn(added, F.array().cast(f"array<{SPAN}>"))
    else:
        rows = docs.withColumn(key, text_key(F.col(text_col))).join(terms.select(F.col("key").alias(key), F.col("terms").alias(added)), key, "left")

    @F.pandas_udf("string")
    def clean(texts: pd.Series, more: pd.Series) -> pd.Series:
        def one(text, terms):
            spans = private_spans(text) + [(x["kind"], x["start"], x["end"]) for x in (terms if terms is not None else ())]
            return hide(text, spans) if spans else text

        return pd.Series(list(map(one, texts, more)), dtype=object)

    return rows.withColumn(text_col, clean(text_col, added)).select(*docs.columns)
