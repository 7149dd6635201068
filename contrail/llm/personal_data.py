"""Finding personal data with a skip-chain conditional random field.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers that are written in full.  What else looks like a number or address in
a text is labelled by a random field over the whole document: neighbours in
the text share a potential, and all mentions with the same digits or name are
tied to one node for the thing they mean.  Belief propagation then carries the
label of a clear mention to unclear ones, such as a phone number repeated
without its country code, however many there are.

The field's potentials are the observed log frequencies of each factor by
itself (piecewise training), counted over all documents given.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LABELS = NONE + 1

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What the field labels besides: anything with an @ inside, and longer numbers.
AFTER_AT = re.compile(r"[^\s@]+")
NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")

NEAR_CHARS = 40  # units this close to each other are neighbours
SHAPES = 2 * 12 * 4 * 2 * 2
ADD_FROM = 0.9


def passes_luhn(digits: str) -> bool:
    ones = [int(d) for d in digits[::-1]]
    return (sum(ones[::2]) + sum(d // 5 + 2 * d % 10 for d in ones[1::2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed patterns accept, in order."""
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def open_units(text: str, at: int, end: int) -> Iterator[tuple[int, int]]:
    """Addresses and longer numbers between two places, in order; each character is looked at a fixed number of times."""
    sign, number = -1, NUMBER.search(text, at, end)
    address = None
    while True:
        while sign < end and (address is None or address[0] < at):
            if address is not None and at < sign:  # the number before it ended inside the name
                address = at, address[1]
                break
            last, address = max(at, sign + 1), None
            sign = text.find("@", last, end)
            if sign < 0:
                sign = end
                break
            start = sign
            while start > last and not text[start - 1].isspace():
                start -= 1
            rest = AFTER_AT.match(text, sign + 1, end)
            if rest and start < sign:
                address = start, rest.end()
        if number and number.start() < at:
            number = NUMBER.search(text, at, end)
        if address and address[0] >= at and (not number or address[0] <= number.start()):
            found = address
        elif number:
            found = number.span()
        else:
            return
        yield found
        at = found[1]


def units_of(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The field's nodes ``(start, label, end)``: accepted spans, and open units (label NONE) between them."""
    nodes, free = [], 0
    for start, kind, end in [*spans, (len(text), NONE, len(text))]:
        if start > free:
            nodes += [(a, NONE, b) for a, b in open_units(text, free, start)]
        if kind != NONE:
            nodes.append((start, kind, end))
        free = max(free, end)
    return nodes


def shape(unit: str) -> int:
    """What a unit looks like, as one of SHAPES numbers."""
    digits = "".join(filter(str.isdigit, unit))
    dots = min(3, unit.count("."))
    broken = any(c in unit for c in " ()-")
    luhn = len(digits) >= 12 and digits.isascii() and passes_luhn(digits)
    return (((("@" in unit) * 12 + min(11, len(digits) // 2)) * 4 + dots) * 2 + broken) * 2 + luhn


def mention(unit: str) -> str:
    """Equal for units that may mean the same thing: the name before an @, or the last seven digits."""
    if "@" in unit:
        return unit.split("@")[0].lower()
    return "".join(filter(str.isdigit, unit))[-7:]


def links_of(text: str, nodes: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Chain links between close neighbours, and the number of the thing that each node mentions."""
    chain = [(i, i + 1) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][2] <= NEAR_CHARS]
    numbers: dict[str, int] = {}
    return chain, [numbers.setdefault(mention(text[start:end]), len(numbers)) for start, _, end in nodes]


def factor_counts(texts: list[str]) -> np.ndarray:
    """How often each shape and each pair of linked labels occurs, as one flat array."""
    shapes, chains, skips = np.zeros((SHAPES, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))
    for text in texts:
        nodes = units_of(text, plain_spans(text))
        chain, things = links_of(text, nodes)
        accepted = {thing for thing, (_, label, _) in zip(things, nodes) if label != NONE}
        # An open mention of an accepted thing is no example of NONE, so it is not counted.
        sure = [label != NONE or thing not in accepted for thing, (_, label, _) in zip(things, nodes)]
        for (start, label, end), counted in zip(nodes, sure):
            if counted:
                shapes[shape(text[start:end]), label] += 1
        for a, b in chain:
            if sure[a] and sure[b]:
                chains[nodes[a][1], nodes[b][1]] += 1
        last: dict[int, int] = {}
        for thing, (_, label, _), counted in zip(things, nodes, sure):
            if counted:
                if thing in last:
                    skips[last[thing], label] += 1
                last[thing] = label
    return np.concatenate([shapes.ravel(), chains.ravel(), skips.ravel()])


class Field:
    """Log potentials of shapes, neighbours and repeated mentions."""

    def __init__(self, counts: np.ndarray):
        shapes = counts[:SHAPES * LABELS].reshape(SHAPES, LABELS)
        chains, skips = counts[SHAPES * LABELS:].reshape(2, LABELS, LABELS)
        prior = (shapes.sum(0) + 1) / (shapes.sum() + LABELS)
        self.node = np.log((shapes + 2 * prior) / (shapes.sum(1, keepdims=True) + 2))
        self.chain = self._pair(chains)
        # Mentions of one thing with two accepted kinds are chance.
        agreed = np.where(np.eye(LABELS, dtype=bool), skips, 0)
        self.skip = self._pair(agreed + agreed.sum() / LABELS * np.eye(LABELS) + 10 * np.eye(LABELS))

    @staticmethod
    def _pair(counts: np.ndarray) -> np.ndarray:
        """Log ratio of how often two labels are linked to how often they would be by chance."""
        p = (counts + 0.1) / (counts + 0.1).sum()
        return np.log(p / (p.sum(1, keepdims=True) * p.sum(0, keepdims=True)))

    def marginals(self, text: str, nodes: list[tuple[int, int, int]]) -> np.ndarray:
        """Label probabilities of all nodes by loopy belief propagation; accepted spans keep their label.

        A thing with accepted mentions is of their kind, whatever its other mentions look like.
        """
        own = np.array([self.node[shape(text[s:e])] if k == NONE else np.where(np.arange(LABELS) == k, 0, -50) for s, k, e in nodes])
        chain, things = links_of(text, nodes)
        things, unclear = np.array(things), np.array([k == NONE for _, k, _ in nodes])
        kinds = np.zeros((things.max() + 1, LABELS))
        np.add.at(kinds, (things[~unclear], [k for _, k, _ in nodes if k != NONE]), 1)
        known = kinds.sum(1) > 0
        told = np.flatnonzero(unclear & known[things])
        own[told] += np.log(kinds[things[told]] / kinds[things[told]].sum(1, keepdims=True) @ np.exp(self.skip))
        own = np.concatenate([own, np.zeros_like(kinds)])  # the things, which only unclear mentions make known
        skip = [(len(nodes) + things[i], i) for i in np.flatnonzero(~known[things] & (np.bincount(things) > 1)[things])]
        links = np.array(chain + skip, int).reshape(-1, 2)
        pair = np.concatenate([np.repeat(self.chain[None], len(chain), 0), np.repeat(self.skip[None], len(skip), 0)])
        source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.r_[len(links):2 * len(links), 0:len(links)]
        sent = np.zeros((2 * len(links), LABELS))
        # Ends when the messages settle.  The limit is for those that never do; by then each has long crossed the text.
        for _ in range(100 + 4 * len(nodes)):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            done = not len(new) or np.abs(new - sent).max() < 1e-4
            sent = 0.5 * (sent + new)
            if done:
                break
        belief = own.copy()
        np.add.at(belief, target, sent)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))[:len(nodes)]

    def spans(self, text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """Accepted spans, and those together with what the field adds."""
        plain = plain_spans(text)
        nodes = units_of(text, plain)
        if all(k != NONE for _, k, _ in nodes):
            return plain, plain
        chance = self.marginals(text, nodes)
        added = [(s, int(p[:NONE].argmax()), e) for (s, k, e), p in zip(nodes, chance) if k == NONE and p[:NONE].max() >= ADD_FROM]
        return plain, sorted(plain + added)


def train_field(docs: DataFrame) -> Field:
    """Potentials counted over all ``docs``; only sums of fixed size reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum((factor_counts(b.column("text").to_pylist()) for b in batches), np.zeros(SHAPES * LABELS + 2 * LABELS**2))
        at = np.flatnonzero(counts)
        yield pa.record_batch({"slot": pa.array(at, pa.int32()), "n": pa.array(counts[at])})

    counts = np.zeros(SHAPES * LABELS + 2 * LABELS**2)
    found = docs.filter(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(run, "slot int, n double")
    for slot, n in found.groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    return Field(counts)


def named(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in square brackets; of overlapping spans the first counts."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256`` for what the fixed patterns accept, ``spans``
    (``kind:start:end`` in code points, comma-joined) with the field's
    additions, and ``redacted``, the text without them.  Null and empty texts
    have no spans and keep their text.  Repeated rows give equal results.
    """
    field = train_field(docs)
    counts = [f"n_{k}" for k in KINDS]
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in counts), ("base_sha256", pa.string()),
                        ("spans", pa.string()), ("redacted", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                plain, every = field.spans(text) if text else ([], [])
                kinds = [k for _, k, _ in plain]
                rows.append((doc_id, *map(kinds.count, range(NONE)), hashlib.sha256(named(plain).encode()).hexdigest(),
                             named(every), redact(text, every) if every else text))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, " + "".join(f"{c} long, " for c in counts) + "base_sha256 string, spans string, redacted string")


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``, and ``n_chars``, if present, counted anew."""
    field = train_field(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(x, field.spans(x)[1]) if x else x for x in batch.column("text").to_pylist()]
            new = {"text": texts, "n_chars": [len(x) if x is not None else None for x in texts]}
            yield pa.record_batch([pa.array(new[f.name], f.type) if f.name in new else batch.column(i) for i, f in enumerate(batch.schema)],
                                  schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
