"""The rules' spans against the same rules in plain Python, and odd texts."""

import hashlib
import random
import re

from eventide.llm import personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind != "ip" or max(map(int, match.split("."))) <= 255,
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain(text: str) -> list[str]:
    kinds = list(RULES)
    found = [(m.start(), kinds.index(k), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text) if holds(k, m[0])]
    return [f"{kinds[k]}:{start}:{end}" for start, k, end in sorted(found)]


def check(spark, docs: dict):
    found = personal_data.document_spans(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert len(found) == len(docs)
    for r in found:
        expected = plain(docs[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), docs[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(e.startswith(k) for e in expected) for k in RULES]
        assert set(expected) <= set(r.spans.split(",")) | {""}
    return {r.doc_id: r.spans for r in found}


def test_rules(spark):
    # Made-up fragments that meet in random order.
    draw = random.Random(2)
    parts = ["a.b@c.d", "@", ".", "..", "x", "é😀", " ", "-", "+", "1", "255", "256", "1.2.3.4", "4111 1111 1111 1111", "4111111111111111", "+1 (743) 555-3824", "(", "00", "_", "\n"]
    docs = {i: "".join(draw.choice(parts) for _ in range(draw.randrange(12))) for i in range(600)}
    docs |= {900: None, 901: "", 902: "7" * 20_000, 903: "a" * 20_000, 904: "x@y" + ".z" * 6000, 905: "+1" + " " * 20_000}
    check(spark, docs)


def test_model_adds_numbers_that_look_like_finds(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = check(spark, texts)
    added = sum(len(s.split(",")) - len(plain(texts[i] or "")) for i, s in found.items() if s)
    clean = [i for i, t in texts.items() if not re.search("[0-9@]", t or "")]
    assert added > 0 and not any(found[i] for i in clean)


def test_a_rare_kind_among_many_others_has_a_threshold(spark):
    # Made-up numbers and addresses.
    rare = spark.range(20).selectExpr("concat('write to user', id, '@mail', id, '.example') AS text")
    many = spark.range(60_000).selectExpr("concat('card 4111 1111 1111 1111 of order ', id, '-', lpad(id * 7919 % 100000000, 8, '0')) AS text")
    assert personal_data.KINDS.index("email") in personal_data.learn(rare.union(many)).thresholds


def test_copies_of_a_text_do_not_change_the_model(spark):
    # Made-up numbers and addresses.
    texts = [f"card 4111 1111 1111 1111 of order {i}-{i * 7919:08d}" for i in range(100)] + [f"write to user{i}@mail{i}.example" for i in range(20)]
    copied = " and ".join(f"{i} 4111-1111-1111-1111" for i in range(20))
    once = spark.createDataFrame([(t,) for t in [*texts, copied]], "text string")

    def learnt(docs):
        model = personal_data.learn(docs)
        # The first line of a printed tree is its name.
        return model.thresholds, [(weight, printed.splitlines()[1:]) for weight, printed in model.trees]

    assert learnt(once.union(spark.range(3000).selectExpr(f"'{copied}' AS text"))) == learnt(once)


def test_no_rows(spark):
    assert personal_data.document_spans(spark.createDataFrame([], "doc_id long, text string, hit string")).collect() == []
