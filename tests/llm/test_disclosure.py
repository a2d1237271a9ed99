"""Personal-data spans against Python's re, and disclosing terms on a small corpus."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pawhouse.llm import disclosure
from pawhouse.llm.disclosure import KINDS, find_personal_data, redact
from pawhouse.llm.scratch import EARLY_FILTER, Scratch
from tests.llm.helpers import ODD_TEXTS, words

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(BASE.items()) for m in re.finditer(p, text or "") if valid(kind, m[0]))


def test_base_spans_equal_plain_patterns(spark):
    # Invented addresses and numbers; the card numbers are the usual test values.
    r = random.Random(4)
    parts = ["a@b.cd", "x.y%z@", "@", "b.c.d", ".", "-", " ", "4111 1111 1111 1111", "4111111111111111", "378282246310005", "10.0.0.1", "300.1.1.1",
             "001.2.3.4", "+1 (555) 010-0199", "+49 30 123456", "+", "é😀", "12", "0", "\n", "word", "(", ")"]
    texts = [*ODD_TEXTS, *("".join(r.choice(parts) for _ in range(r.randrange(1, 14))) for _ in range(400)), "1" * 50_000, "a." * 20_000, "a@b" + ".c" * 20_000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {x.doc_id: [tuple(s) for s in x.base] for x in find_personal_data(spark, docs).collect()}
    assert got == {k: expected(t) for k, t in enumerate(texts)}


def test_terms_that_give_an_entity_away(spark):
    texts = [f"{' '.join(words(k, 8))} write to zorblax the great at zor@example.com today {k}" for k in range(6)]
    texts += [f"{' '.join(words(k, 30))} write to the great people at home today" for k in range(100, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(spark, docs).join(docs, "doc_id").withColumn("clean", redact(F.col("text"), F.col("spans")))
    got = {r.doc_id: r for r in found.collect()}
    for k in range(6):
        named = {texts[k][s.start:s.stop]: KINDS[s.kind] for s in got[k].spans}
        assert named == {"zorblax": "name", "zor@example.com": "email"}
        assert got[k].clean == texts[k].replace("zorblax", "").replace("zor@example.com", "[EMAIL]")
    assert all(not got[k].spans and got[k].clean == texts[k] for k in range(6, 106))
    assert find_personal_data(spark, docs.limit(0)).count() == 0


def test_copies_of_a_text_are_one_piece_of_evidence(spark):
    # A made-up name and address; one of the three texts that hold them has many copies.
    texts = [f"{' '.join(words(k, 8))} write to zorblax the great at zor@example.com today" for k in range(3)]
    texts += [texts[0]] * 300 + [f"{' '.join(words(k, 30))} write to the great people at home today" for k in range(100, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(spark, docs).collect():
        named = {texts[r.doc_id][s.start:s.stop]: KINDS[s.kind] for s in r.spans}
        assert named == ({"zorblax": "name", "zor@example.com": "email"} if "zorblax" in texts[r.doc_id] else {})


def test_disclosing_terms_equal_plain_counts(spark):
    """Made-up texts whose words go with a kind, a mail domain or one address, far away from it or without it."""
    r, texts = random.Random(8), []
    for k in range(400):
        text = words(k, 25, 200)
        if k % 8 == 0:
            text = ["Invoice", *text, f"u{k}@{'acme' if k % 16 else 'other'}.example", *(["plant"] if k % 16 else [])]
        elif k % 8 == 1:
            text = [*text, "+49 30 1234567" if k % 16 == 1 else "10.0.0.%d" % (k % 200), "call"]
        elif k % 40 == 2:
            text = [*text, "INVOICE"]
        texts.append(" ".join(text))
    texts += texts[:60] + [r"a.b@c.example " * 3]
    once = list(dict.fromkeys(texts))
    terms = [set(re.findall(r"[^\W\d_]{3,}", t.lower())) for t in once]
    n_term, n_entity, n_both = Counter(w for ws in terms for w in ws), Counter(), Counter()
    for text in once:
        spans, entities, outside = expected(text), set(), text
        for start, kind, stop in reversed(spans):
            entities |= {kind, (kind, text[start:stop].lower())} | ({text[start:stop].lower().split("@")[1]} if kind == 0 else set())
            outside = outside[:start] + " " + outside[stop:]
        n_entity.update(entities)
        n_both.update((e, w) for e in entities for w in set(re.findall(r"[^\W\d_]{3,}", outside.lower())))
    n_both = {pair: n for pair, n in n_both.items() if n >= 3}
    told = {}
    for (e, w), n in n_both.items():
        known, own = math.log(n / n_term[w]), math.log((len(once) + 1) / n_entity[e])
        if 1 + known / own >= 0.7 and n * (known + own) > math.log(len(n_both)):
            told[w] = max(told.get(w, 0), 1 + known / own)
    assert {"invoice", "plant", "call"} <= set(told) and len(told) < 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(spark, docs).collect():
        text, base = texts[row.doc_id], expected(texts[row.doc_id])
        more = [(m.start(), KINDS.index("name" if told[m[0].lower()] >= 0.9 else "term"), m.end()) for m in re.finditer(r"[^\W\d_]+", text)
                if m[0].lower() in told and not any(a < m.end() and m.start() < b for a, _, b in base)]
        assert [tuple(s) for s in row.spans] == sorted(base + more), text


def test_values_in_few_texts_are_not_paired_with_words(spark, monkeypatch):
    # Made-up addresses: one stands in three texts, the others in one each; all are at domains of their own.
    texts = [f"{' '.join(words(k, 8))} write to us at zor@zor.example today" for k in range(3)]
    texts += [f"{' '.join(words(k, 8))} write to us at u{k}@d{k}.example today" for k in range(10, 20)]
    texts += [" ".join(words(k, 30)) for k in range(100, 200)]
    paired, company = [], disclosure.company
    monkeypatch.setattr(disclosure, "company", lambda found: paired.extend(company(found).collect()) or company(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert find_personal_data(spark, docs).count() == len(texts)
    held = Counter(r.entity for r in paired if r.term == "write")
    assert sorted(held.values()) == [3, 3, 13]
    assert {r.entity for r in paired} == set(held)


def test_most_texts_without_disclosing_terms_are_not_shuffled(spark, monkeypatch):
    # A made-up name and address in six texts; the other texts hold neither.
    texts = [f"{' '.join(words(k, 8))} write to zorblax the great at zor@example.com today {k}" for k in range(6)]
    texts += [f"{' '.join(words(k, 30))} write to the great people at home today" for k in range(100, 200)]
    planned, write = [], Scratch.write
    monkeypatch.setattr(Scratch, "write", lambda self, frame: planned.append(frame._jdf.queryExecution().optimizedPlan().toString()) or write(self, frame))
    monkeypatch.setitem(EARLY_FILTER, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.spans] for r in find_personal_data(spark, docs).collect()}
    assert found == {k: ["zorblax", "zor@example.com"] if k < 6 else [] for k in range(len(texts))}
    assert any("might_contain" in plan for plan in planned)
