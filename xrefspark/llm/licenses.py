"""Licence scans: which licences a text states, and how free they leave it.

One Aho-Corasick automaton runs over the words of every text and finds notice phrases
and identifier tags at once. The expression after a tag (``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``) is turned into postfix order by the shunting-yard method and
evaluated: of licences joined by OR the freest counts, joined by AND the strictest, and
WITH loosens a licence by its exception. A licence of unknown name counts as the strictest.

Defined results: a NULL or empty text has no words, no labels and score 0; repeated rows
are each reported; an expression that breaks off counts as far as it makes sense; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import read_table

#: Phrases whose places are counted, and the licence each names.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices.
PHRASES = {
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "redistributions of source code must retain": "bsd",
    "mozilla public license version 2": "mpl-2",
    "cc by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

#: How freely a licence lets its text be used, by the start of its name; 1 is freest.
FREEDOM = {
    "agpl": 0.3,
    "apache": 1.0,
    "bsd": 1.0,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "cc-by-sa": 0.5,
    "cc-by": 0.9,
    "cc0": 1.0,
    "epl": 0.6,
    "gpl": 0.4,
    "isc": 1.0,
    "lgpl": 0.6,
    "mit": 1.0,
    "mpl": 0.7,
    "proprietary": 0.0,
    "unlicense": 1.0,
    "zlib": 1.0,
}
EXCEPTION_BONUS = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: Words are runs of digits, letters and anything beyond ASCII; A-Z is lower-cased.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_RAW_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_IDENTIFIER = re.compile(r"(?:DocumentRef-[A-Za-z0-9.-]+:)?[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?")
_EXPRESSION = re.compile(rf"{_IDENTIFIER.pattern}|\n|[^\s]")

RESULT = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double, expressions string"
)


def freedom(label: str) -> float | None:
    """Freedom of a licence name, None for a name that is no known licence."""
    return next((v for start, v in FREEDOM.items() if label.startswith(start)), None)


def label_of(identifier: str) -> str:
    """Short label of a licence identifier: ``GPL-3.0-or-later`` is ``gpl-3``."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", name) if name.startswith("cc") else re.sub(r"(\.0)+$", "", name)


def _is_prose(token: str, following: str | None) -> bool:
    """Whether a plain word goes on as a sentence (``MIT and the rest``), not as an expression."""
    plain = token.isalpha() and not token.isupper() and freedom(label_of(token)) is None
    return plain and following is not None and following[0].isalnum() and following.lower() not in PRECEDENCE


def postfix(tokens: Iterable[str], tagged: bool = True) -> list[str]:
    """Operands and operators in postfix order; what doesn't fit the grammar ends the expression.

    Any identifier is an operand. Only after an operator in small letters, or at the start
    if that isn't ``tagged`` by a colon, may a sentence follow instead.
    """
    out, held, operand_next, formal = [], [], True, tagged
    for token, following in pairwise(chain(tokens, [None])):
        word = token.lower()
        if operand_next and token == "(":
            held.append(token)
        elif not operand_next and token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        elif not operand_next and word in PRECEDENCE:
            while held and PRECEDENCE.get(held[-1], 0) >= PRECEDENCE[word]:
                out.append(held.pop())
            held.append(word)
            operand_next, formal = True, token.isupper()
        elif (
            operand_next
            and word not in PRECEDENCE
            and _IDENTIFIER.fullmatch(token)
            and (formal or not _is_prose(token, following))
        ):
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next:  # an operator, or nothing but brackets, came last
        while held and held[-1] == "(":
            held.pop()
        held = held[:-1]
    return out + [op for op in reversed(held) if op != "("]


def evaluate(order: list[str]) -> tuple[float, set[str]]:
    """Freedom and licence labels of an expression in postfix order."""
    stack: list[tuple[float, set[str]]] = []
    for token in order:
        if token in PRECEDENCE:
            (b, right), (a, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((min(1.0, a + EXCEPTION_BONUS), left))
            else:
                stack.append(((max if token == "or" else min)(a, b), left | right))
        else:
            label = label_of(token)
            stack.append((freedom(label) or 0.0, {label}))
    return stack[-1] if stack else (1.0, set())


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    named: dict[str, list[tuple[str, bool]]] = {}
    for phrases, base in ((BASE_PHRASES, True), (PHRASES, False), ({TAG: ""}, False)):
        for phrase, label in phrases.items():
            named.setdefault(phrase, []).append((label, base))
    for phrase, labels in named.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, labels))
    found.make_automaton()
    return found


def _end_of_word(text: str, n: int, at: int) -> int:
    """Where the n-th word after a position ends, from 0."""
    return next(islice(_RAW_WORD.finditer(text, at), n, None)).end()


def _expression_at(text: str, end: int) -> list[str]:
    """Postfix order of the expression after a tag that ends here."""
    # Read one by one up to the end of the expression or its line, however long the line is.
    tokens = takewhile(lambda t: t != "\n", (m.group() for m in _EXPRESSION.finditer(text, end)))
    first = next(tokens, None)
    tagged = first == ":"
    return postfix(tokens if tagged or first is None else chain([first], tokens), tagged)


def scan_text(text: str | None) -> tuple:
    """The columns of RESULT after ``doc_id``."""
    text = text or ""
    words = text.encode().translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    starts, base_labels, labels, scores, expressions = [], set(), set(), [], []
    at = number = 0
    tag_words = tag_end = 0  # words up to the end of the last tag, and where it ends
    for end, (length, named) in _automaton().iter(joined):
        start = end - length
        # Matches come by their end, so a start may lie before the last one.
        number += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
        at = start
        for label, base in named:
            if base:
                starts.append(number)
                base_labels.add(label)
            if label:
                labels.add(label)
                scores.append(freedom(label) or 0.0)
            else:
                tag_end = _end_of_word(text, number + TAG.count(" ") - tag_words, tag_end)
                tag_words = number + TAG.count(" ") + 1
                order = _expression_at(text, tag_end)
                score, stated = evaluate(order)
                if stated:
                    scores.append(score)
                    labels |= stated
                    expressions.append(" ".join(order))
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        min(scores, default=0.0),
        "; ".join(expressions),
    )


def scan(docs: DataFrame) -> DataFrame:
    """Licence statements of every text; the words are numbered from 0.

    ``score`` is the freedom that the strictest statement leaves, 0 where there is none.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(scan_text(t.as_py()) for t in batch.column("text")))
            columns = list(found) or [()] * 8
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
            names = [c.split()[0] for c in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]], names
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(rows, RESULT)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document, to keep text that may not be used out of training."""
    return scan(read_table(spark, tables_dir, "documents"))
