import random
import re

from corpora import DOCUMENTS, ODD_TEXTS, rows, sentence
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from botsight.llm import personal_data as pd

# All addresses and numbers in this file are made up for the tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def by_plain_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    return ([(0, *m.span()) for m in EMAIL.finditer(text)]
            + [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
            + [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and pd.passes_luhn(digits(m))]
            + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15])


@given(st.text(st.sampled_from("0123456789012345.. -@+()aZ%_é\n"), max_size=60))
@settings(max_examples=1500, deadline=None)
def test_patterns_match_their_plain_form(text):
    assert pd.pattern_spans(text) == by_plain_patterns(text)


def test_patterns_in_longer_texts():
    text = "Mail x.y@a.example.com@b.c.d or 4111 1111-1111 1111, 010.0.0.255.7.8.9.1 and +1 (302) 555-8032."
    assert pd.pattern_spans(text) == by_plain_patterns(text)
    assert [k for k, *_ in pd.pattern_spans(text)] == [0, 1, 1, 2, 3]


def labelled_texts(rng):
    def number(form):
        return re.sub("#", lambda _: str(rng.randrange(10)), form)

    for _ in range(300):
        kind = rng.choice(["phone", "email", None])
        value = {"phone": number("+1 (###) 555-####"), "email": f"{sentence(rng, 1)}.{number('##')}@mail.example.com", None: number("##")}[kind]
        before = sentence(rng, 5) + " "
        yield before + value + " " + sentence(rng, 5), [(kind, len(before), len(before) + len(value))] if kind else []


def test_model_learns_spans_and_generalises(spark):
    rng = random.Random(4)
    table = spark.createDataFrame(list(labelled_texts(rng)), "text string, spans array<struct<kind:string,start:int,end:int>>")
    model = pd.learn_tagger(table)
    right = total = 0
    for text, spans in labelled_texts(random.Random(5)):
        stretches = pd.marked_stretches(text)
        for stretch in stretches:
            words, tags = next(iter(pd.labelled_words(text, [(pd.KINDS.index(k), a, b) for k, a, b in spans])))
            right += (pd.best_tags(model, [model.scores(words)])[0] == tags).all()
            total += 1
    assert right >= 0.98 * total
    # No pattern fits an address without a dot in its domain; its shape is still known.
    (base, added), = pd.all_spans(["write to abc.12@mail today"], model)
    assert base == [] and added in ([], [(0, 9, 20)])


def test_other_forms_and_lists_of_numbers(spark):
    """Numbers that no pattern matches are found, and no added span fails its kind's check."""
    rng = random.Random(6)
    texts = []
    for i in range(400):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randrange(10**4):04d}"
        other = rng.choice([f"order {rng.randrange(10**16):016d}", f"on 2016-04-{i % 28 + 1:02d}", f"room {i}", f"host 10.0.{i % 256}.7"])
        texts.append(f"{sentence(rng, 4)} {phone} {sentence(rng, 3)} {other} {sentence(rng, 2)}")
    model = pd.learn_tagger(pd.label_by_patterns(spark.createDataFrame(rows(texts), DOCUMENTS)))
    cases = {
        "call +1 (302) 555-8032, (302) 555-8033 now": ["(302) 555-8033"],
        "call 302-555-8032 or 303.555.8044; today": ["302-555-8032", "303.555.8044"],
        "paid by 4111111111111112 on 2016-04-03": [],
        "room 12": [],
    }
    for (text, wanted), (_, added) in zip(cases.items(), pd.all_spans(list(cases), model), strict=True):
        assert [text[a:b] for _, a, b in added] == wanted, text
    for (base, added), text in zip(pd.all_spans(texts, model), texts, strict=True):
        assert all(pd.fits_kind(k, text[a:b]) for k, a, b in added) and not added, text


def test_long_words_and_stretches(spark):
    """Shapes cover whole words, and long runs of numbers teach in parts."""
    assert pd.shape_features("1a" * 5000) != pd.shape_features("1a" * 4999 + "1b@")
    assert all(len(f) < 80 for f in pd.shape_features("1-a." * 50_000))
    parts = list(pd.labelled_words("7 " * 100, []))
    assert [len(words) for words, _ in parts] == [40, 40, 26]
    table = spark.createDataFrame([("1 " * 3000, []), (None, None)], "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert pd.learn_tagger(table).scores(["1"]).argmax() == 0


def test_best_path_equals_trying_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(0)
    tags = len(pd.KINDS) + 1
    model = pd.TaggingModel({}, np.zeros((0, tags)), rng.normal(size=(tags, tags)))
    scores = [rng.normal(size=(n, tags)) for n in (1, 3, 4, 3)]
    for got, s in zip(pd.best_tags(model, scores), scores, strict=True):
        def value(path, s=s):
            return sum(s[i, t] for i, t in enumerate(path)) + sum(model.transitions[a, b] for a, b in itertools.pairwise(path))
        assert tuple(got) == max(itertools.product(range(tags), repeat=len(s)), key=value)


def test_masking_keeps_all_else(spark):
    texts = [*ODD_TEXTS, "Call +1 (302) 555-8032 or mail a.b@c.example.com now"]
    docs = spark.createDataFrame(rows(texts), DOCUMENTS)
    model = pd.learn_tagger(pd.label_by_patterns(docs))
    masked = pd.mask_documents(docs, model)
    assert masked.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert [got[i] for i in range(len(texts))] == [*ODD_TEXTS, "Call [phone] or mail [email] now"]
    found = docs.select(pd.find_personal_data(F.col("text"), model).alias("f")).collect()
    assert sum(len(r["f"]["matched"]) for r in found) == 2
    assert pd.learn_tagger(pd.label_by_patterns(docs.where("false"))).scores(["a"]).argmax() == 0


def test_labelled_sample_is_read_from_files(spark):
    """So tasks that learn from it run one Python process each, not a second one to find the patterns."""
    docs = spark.createDataFrame(rows(["Call +1 (302) 555-8032 now", "nothing here"]), DOCUMENTS)
    labelled = pd.label_by_patterns(docs)
    assert "ArrowEvalPython" not in labelled._jdf.queryExecution().executedPlan().toString()
    assert [(r["text"], len(r["spans"])) for r in labelled.collect()] == [("Call +1 (302) 555-8032 now", 1)]


def test_few_texts_are_masked_at_a_time(spark, monkeypatch):
    """Texts go through in runs of a bounded size; null, empty and longer ones keep their places."""
    import numpy as np
    import pyarrow as pa

    texts = ["a" * 50, None, "", "mail a.b@c.example.com", "x 1 y", None, "b" * 9]
    model = pd.TaggingModel({}, np.zeros((0, len(pd.KINDS) + 1)), np.zeros((len(pd.KINDS) + 1,) * 2))
    sizes, all_spans = [], pd.all_spans
    monkeypatch.setattr(pd, "_MASKED_BYTES", 30)
    monkeypatch.setattr(pd, "all_spans", lambda part, model: sizes.append(len(part)) or all_spans(part, model))
    got = pd.masked_texts(pa.array(["left out", *texts])[1:], model)
    assert got.to_pylist() == [*texts[:3], "mail [email]", *texts[4:]]
    assert sum(sizes) == len(texts) and len(sizes) > 2
