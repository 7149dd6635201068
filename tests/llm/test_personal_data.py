"""Plain spans against the patterns themselves, and texts that would stall a careless search.  All data are made up."""

import hashlib
import random
import re
import time

from contrail.llm import personal_data

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
}
UNIT = re.compile(r"[^\s@]+@[^\s@]+|\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_spans_equal_the_patterns(spark):
    r = random.Random(8)
    parts = ["a.b", "@", "x-1.org", " ", "10.0.0.7", "256", ".", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (743) 555-3824", "12", "-", "é", "\n", "(", "+"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(800)] + [None, "", "4111111111111111"]
    out = {x["doc_id"]: x for x in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        want = []
        for order, (kind, (pattern, fits)) in enumerate(PATTERNS.items()):
            found = [m for m in re.finditer(pattern, text or "") if fits(m[0])]
            assert out[i][f"n_{kind}"] == len(found), (kind, text)
            want += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
        listed = [x for *_, x in sorted(want)]
        assert out[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(out[i]["spans"].split(",")) | {""}


def test_open_units_equal_one_pattern():
    r = random.Random(3)
    for _ in range(20_000):
        text = "".join(r.choices(["@", "a", "b.c", " ", "1234567", "12", "-", "(", ".", "\n", "99999999"], k=r.randint(1, 14)))
        at = r.randint(0, 3)
        assert list(personal_data.open_units(text, at, len(text))) == [m.span() for m in UNIT.finditer(text, at)], text


def test_long_runs_take_seconds():
    start = time.monotonic()
    for text in ("a" * 1_000_000, "中" * 1_000_000, "a@" * 200_000, "0" * 5000 + ".1.1.1", "1.1." * 100_000, "7" * 1_000_000):
        personal_data.units_of(text, personal_data.plain_spans(text))
    assert time.monotonic() - start < 30
